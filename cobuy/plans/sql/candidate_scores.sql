WITH edges AS (
SELECT * FROM (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM v GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(*) AS i
  FROM v a JOIN v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
  GROUP BY ALL
)
SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
       CAST(CAST(i.i / (na.n + nb.n - i.i) AS FLOAT) AS DOUBLE) AS jaccard,
       CAST(i.i AS DOUBLE) AS intersection_size, CAST(na.n + nb.n - i.i AS DOUBLE) AS union_size
FROM i
JOIN n na ON i.country IS NOT DISTINCT FROM na.country AND i.region IS NOT DISTINCT FROM na.region
         AND i.daypart IS NOT DISTINCT FROM na.daypart AND i.item_a = na.item
JOIN n nb ON i.country IS NOT DISTINCT FROM nb.country AND i.region IS NOT DISTINCT FROM nb.region
         AND i.daypart IS NOT DISTINCT FROM nb.daypart AND i.item_b = nb.item

) WHERE intersection_size > 100
UNION ALL
SELECT * FROM (
SELECT country, region, daypart, item_id AS item_a, item_id AS item_b, 1.0::DOUBLE AS jaccard,
       CAST(count(*) AS DOUBLE) AS intersection_size, CAST(count(*) AS DOUBLE) AS union_size
FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY country, region, daypart, item_id

) WHERE intersection_size > 100
), seeds AS (
  SELECT DISTINCT request_id, country, region, daypart, unnest(seeds) AS seed, seeds FROM rec_requests
  WHERE seeds IS NOT NULL AND len(seeds) > 0
), scores AS (
  SELECT s.request_id, e.item_b AS item, sum(e.jaccard) AS score
  FROM (SELECT DISTINCT request_id, country, region, daypart, seed, seeds FROM seeds WHERE seed IS NOT NULL) s
  JOIN edges e ON e.country = s.country AND e.region = s.region AND e.daypart = s.daypart AND e.item_a = s.seed
  WHERE NOT list_contains(list_filter(s.seeds, lambda x: x IS NOT NULL), e.item_b)
  GROUP BY s.request_id, e.item_b
)
SELECT * FROM scores
