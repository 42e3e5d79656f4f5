WITH vals AS (
  SELECT DISTINCT TRY_CAST(sku AS BIGINT) AS v FROM products
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
)
SELECT prod_num, count(*) AS lines, CAST(sum(line_qty) AS BIGINT) AS units,
       min(trans_date) AS first_day, max(trans_date) AS last_day
FROM pos_lines l
WHERE NOT (coalesce(regexp_matches(l.prod_num, '^[+-]?[0-9]+$'), false)
           AND TRY_CAST(l.prod_num AS BIGINT) IN (SELECT v FROM vals WHERE v IS NOT NULL))
GROUP BY prod_num
