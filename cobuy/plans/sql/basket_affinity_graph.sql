WITH usable AS (
  SELECT DISTINCT * FROM products
), cat AS (
  SELECT * FROM usable
  WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0 AND regexp_matches(sku, '^[+-]?[0-9]+$')
), lines AS (
  SELECT * FROM pos_lines WHERE regexp_matches(prod_num, '^[+-]?[0-9]+$') AND trans_date > (SELECT max(trans_date) FROM pos_lines) - INTERVAL 30 DAY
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
), g_v AS (
  SELECT DISTINCT country, region, daypart, item, stamp AS actor FROM prepared WHERE stamp IS NOT NULL AND item IS NOT NULL
), g_n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM g_v GROUP BY ALL
), g_i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(*) AS i
  FROM g_v a JOIN g_v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
  GROUP BY ALL
), g AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         CAST(CAST(i.i / (na.n + nb.n - i.i) AS FLOAT) AS DOUBLE) AS jaccard,
         CAST(i.i AS DOUBLE) AS intersection_size, CAST(na.n + nb.n - i.i AS DOUBLE) AS union_size
  FROM g_i i
  JOIN g_n na ON i.country IS NOT DISTINCT FROM na.country AND i.region IS NOT DISTINCT FROM na.region AND i.daypart IS NOT DISTINCT FROM na.daypart AND i.item_a = na.item
  JOIN g_n nb ON i.country IS NOT DISTINCT FROM nb.country AND i.region IS NOT DISTINCT FROM nb.region AND i.daypart IS NOT DISTINCT FROM nb.daypart AND i.item_b = nb.item
  WHERE i.i > 100
  UNION ALL
  SELECT country, region, daypart, item, item, 1.0::DOUBLE, CAST(count(*) AS DOUBLE), CAST(count(*) AS DOUBLE)
  FROM prepared WHERE stamp IS NOT NULL AND item IS NOT NULL
  GROUP BY country, region, daypart, item HAVING count(*) > 100
)
SELECT * FROM g
