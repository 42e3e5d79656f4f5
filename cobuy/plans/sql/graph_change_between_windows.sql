WITH usable AS (
  SELECT DISTINCT * FROM products
), cat AS (
  SELECT * FROM usable
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), lines AS (
  SELECT * FROM pos_lines WHERE regexp_matches(prod_num, '^[+-]?[0-9]+$') AND trans_date < DATE '2026-04-01'
), prepared AS (
  SELECT l.store_country AS country, l.store_region AS region, l.guest_id AS actor, l.tx_stamp AS stamp,
         CAST(p.producthash AS VARCHAR) AS item, l.trans_date AS day, l.hhmmss,
         CASE WHEN l.hhmmss >= 40000 AND l.hhmmss < 110000 THEN 'morning'
              WHEN l.hhmmss >= 110000 AND l.hhmmss < 140000 THEN 'lunch'
              WHEN l.hhmmss >= 140000 AND l.hhmmss < 170000 THEN 'afternoon'
              WHEN l.hhmmss >= 170000 AND l.hhmmss < 230000 THEN 'evening'
              ELSE 'night' END AS daypart
  FROM lines l JOIN cat p ON TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
  GROUP BY l.store_country, l.store_region, l.guest_id, l.tx_stamp, p.producthash, l.trans_date, l.hhmmss
), usable2 AS (
  SELECT DISTINCT * FROM products
), cat2 AS (
  SELECT * FROM usable2
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), lines2 AS (
  SELECT * FROM pos_lines WHERE regexp_matches(prod_num, '^[+-]?[0-9]+$') AND trans_date >= DATE '2026-04-01'
), prepared2 AS (
  SELECT l.store_country AS country, l.store_region AS region, l.guest_id AS actor, l.tx_stamp AS stamp,
         CAST(p.producthash AS VARCHAR) AS item, l.trans_date AS day, l.hhmmss,
         CASE WHEN l.hhmmss >= 40000 AND l.hhmmss < 110000 THEN 'morning'
              WHEN l.hhmmss >= 110000 AND l.hhmmss < 140000 THEN 'lunch'
              WHEN l.hhmmss >= 140000 AND l.hhmmss < 170000 THEN 'afternoon'
              WHEN l.hhmmss >= 170000 AND l.hhmmss < 230000 THEN 'evening'
              ELSE 'night' END AS daypart
  FROM lines2 l JOIN cat2 p ON TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
  GROUP BY l.store_country, l.store_region, l.guest_id, l.tx_stamp, p.producthash, l.trans_date, l.hhmmss
), gb_v AS (
  SELECT DISTINCT country, region, daypart, item, actor AS actor FROM prepared WHERE actor IS NOT NULL AND item IS NOT NULL
), gb_n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM gb_v GROUP BY ALL
), gb_i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(*) AS i
  FROM gb_v a JOIN gb_v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
  GROUP BY ALL
), gb AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         CAST(CAST(i.i / (na.n + nb.n - i.i) AS FLOAT) AS DOUBLE) AS jaccard,
         CAST(i.i AS DOUBLE) AS intersection_size, CAST(na.n + nb.n - i.i AS DOUBLE) AS union_size
  FROM gb_i i
  JOIN gb_n na ON i.country IS NOT DISTINCT FROM na.country AND i.region IS NOT DISTINCT FROM na.region AND i.daypart IS NOT DISTINCT FROM na.daypart AND i.item_a = na.item
  JOIN gb_n nb ON i.country IS NOT DISTINCT FROM nb.country AND i.region IS NOT DISTINCT FROM nb.region AND i.daypart IS NOT DISTINCT FROM nb.daypart AND i.item_b = nb.item
  WHERE i.i > 1
), ga_v AS (
  SELECT DISTINCT country, region, daypart, item, actor AS actor FROM prepared2 WHERE actor IS NOT NULL AND item IS NOT NULL
), ga_n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM ga_v GROUP BY ALL
), ga_i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(*) AS i
  FROM ga_v a JOIN ga_v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
  GROUP BY ALL
), ga AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         CAST(CAST(i.i / (na.n + nb.n - i.i) AS FLOAT) AS DOUBLE) AS jaccard,
         CAST(i.i AS DOUBLE) AS intersection_size, CAST(na.n + nb.n - i.i AS DOUBLE) AS union_size
  FROM ga_i i
  JOIN ga_n na ON i.country IS NOT DISTINCT FROM na.country AND i.region IS NOT DISTINCT FROM na.region AND i.daypart IS NOT DISTINCT FROM na.daypart AND i.item_a = na.item
  JOIN ga_n nb ON i.country IS NOT DISTINCT FROM nb.country AND i.region IS NOT DISTINCT FROM nb.region AND i.daypart IS NOT DISTINCT FROM nb.daypart AND i.item_b = nb.item
  WHERE i.i > 1
)
SELECT coalesce(b.country, a.country) AS country, coalesce(b.region, a.region) AS region,
       coalesce(b.daypart, a.daypart) AS daypart, coalesce(b.item_a, a.item_a) AS item_a,
       coalesce(b.item_b, a.item_b) AS item_b, b.jaccard AS jaccard_before, a.jaccard AS jaccard_after,
       CASE WHEN b.jaccard IS NULL THEN 'added' WHEN a.jaccard IS NULL THEN 'removed'
            WHEN b.jaccard <> a.jaccard THEN 'changed' ELSE 'same' END AS change
FROM gb b FULL OUTER JOIN ga a ON b.country IS NOT DISTINCT FROM a.country AND b.region IS NOT DISTINCT FROM a.region
  AND b.daypart IS NOT DISTINCT FROM a.daypart AND b.item_a = a.item_a AND b.item_b = a.item_b
