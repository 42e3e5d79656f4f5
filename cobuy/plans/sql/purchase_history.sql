WITH usable AS (
  SELECT DISTINCT * FROM products
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), m AS (
  SELECT l.*, p.producthash FROM pos_lines l JOIN usable p
    ON regexp_matches(l.prod_num, '^[+-]?[0-9]+$') AND TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
)
SELECT guest_id AS actor, CAST(producthash AS VARCHAR) AS item, count(DISTINCT tx_stamp) AS transactions,
       CAST(sum(line_qty) AS BIGINT) AS units, min(trans_date) AS first_day, max(trans_date) AS last_day
FROM m GROUP BY guest_id, producthash
