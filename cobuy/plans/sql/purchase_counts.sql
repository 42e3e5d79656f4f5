WITH usable AS (
  SELECT DISTINCT * FROM products
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), m AS (
  SELECT l.*, p.producthash FROM pos_lines l JOIN usable p
    ON regexp_matches(l.prod_num, '^[+-]?[0-9]+$') AND TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
)
SELECT store_country AS country, store_region AS region, guest_id AS actor, CAST(producthash AS VARCHAR) AS item,
       count(DISTINCT tx_stamp) AS purchases,
       CASE WHEN hhmmss < 110000 THEN 'morning' WHEN hhmmss < 143000 THEN 'midday'
            WHEN hhmmss < 180000 THEN 'evening' ELSE 'night' END AS daypart
FROM m GROUP BY ALL
