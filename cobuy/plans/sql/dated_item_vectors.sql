SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text, count(*) AS m
FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY country, region, daypart, item_id, actor_id, day_text
