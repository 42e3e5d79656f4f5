WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, count(DISTINCT a.actor) AS shared
FROM v a JOIN v b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.item <> b.item
GROUP BY a.country, a.region, a.daypart, a.item, b.item
