WITH cat AS (
  SELECT DISTINCT * FROM products
), usable AS (
  SELECT * FROM cat
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), recent AS (
  SELECT * FROM pos_lines
  WHERE loaded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND regexp_matches(prod_num, '^[+-]?[0-9]+$')
)
SELECT l.store_country AS country, l.store_region AS region, l.guest_id AS actor, l.tx_stamp AS stamp,
       p.producthash AS item, CAST(sum(l.line_qty) AS BIGINT) AS qty, l.trans_date AS day, l.hhmmss,
       CASE WHEN l.hhmmss >= 40000 AND l.hhmmss < 110000 THEN 'morning'
            WHEN l.hhmmss >= 110000 AND l.hhmmss < 140000 THEN 'lunch'
            WHEN l.hhmmss >= 140000 AND l.hhmmss < 170000 THEN 'afternoon'
            WHEN l.hhmmss >= 170000 AND l.hhmmss < 230000 THEN 'evening'
            ELSE 'night' END AS daypart
FROM recent l JOIN usable p ON TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
GROUP BY l.store_country, l.store_region, l.guest_id, l.tx_stamp, p.producthash, l.trans_date, l.hhmmss
