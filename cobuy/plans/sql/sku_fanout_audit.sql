WITH usable AS (
  SELECT DISTINCT * FROM products
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), shared AS (
  SELECT TRY_CAST(sku AS BIGINT) AS sku_value, count(*) AS catalogue_rows,
         list_sort(list(DISTINCT producthash)) AS items
  FROM usable GROUP BY 1 HAVING count(*) >= 2
), lines AS (
  SELECT TRY_CAST(prod_num AS BIGINT) AS sku_value, count(*) AS lines FROM pos_lines
  WHERE regexp_matches(prod_num, '^[+-]?[0-9]+$') GROUP BY 1
)
SELECT s.sku_value, s.catalogue_rows, s.items, coalesce(l.lines, 0) AS lines,
       coalesce(l.lines, 0) * (s.catalogue_rows - 1) AS extra_rows
FROM shared s LEFT JOIN lines l USING (sku_value)
