WITH pairs AS (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(DISTINCT a.actor) AS shared
FROM v a JOIN v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
GROUP BY a.country, a.region, a.daypart, a.item, b.item
), seg AS (
  SELECT country, region, daypart, count(*) AS rows, count(DISTINCT item_id) AS items, count(DISTINCT actor_id) AS actors
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT country, region, daypart, count(*) FILTER (WHERE shared > 100) AS edges, max(shared) AS max_shared
  FROM pairs GROUP BY ALL
)
SELECT s.country, s.region, s.daypart, s.rows, s.items, s.actors,
       CAST(coalesce(p.edges, 0) AS BIGINT) AS edges, CAST(coalesce(p.max_shared, 0) AS BIGINT) AS max_shared
FROM seg s LEFT JOIN p ON s.country IS NOT DISTINCT FROM p.country AND s.region IS NOT DISTINCT FROM p.region
                     AND s.daypart IS NOT DISTINCT FROM p.daypart
