WITH usable AS (
  SELECT DISTINCT * FROM products
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), matched AS (
  SELECT l.*, p.producthash FROM pos_lines l JOIN usable p ON TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
  WHERE regexp_matches(l.prod_num, '^[+-]?[0-9]+$')
), parts AS (
  SELECT tx_stamp, CASE WHEN min(trans_date) >= DATE '2026-05-01' THEN 'test' ELSE 'train' END AS part FROM matched GROUP BY tx_stamp
)
SELECT DISTINCT part, tx_stamp AS tx_id, store_country AS country, store_region AS region, guest_id AS customer_id,
       CAST(producthash AS VARCHAR) AS item_id,
       CASE WHEN hhmmss >= 40000 AND hhmmss < 110000 THEN 'morning'
            WHEN hhmmss >= 110000 AND hhmmss < 140000 THEN 'lunch'
            WHEN hhmmss >= 140000 AND hhmmss < 170000 THEN 'afternoon'
            WHEN hhmmss >= 170000 AND hhmmss < 230000 THEN 'evening'
            ELSE 'night' END AS daypart
FROM matched JOIN parts USING (tx_stamp)
