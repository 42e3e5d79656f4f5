SELECT country, region, daypart, item_id AS item_a, item_id AS item_b, 1.0::DOUBLE AS jaccard,
       CAST(count(*) AS DOUBLE) AS intersection_size, CAST(count(*) AS DOUBLE) AS union_size
FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY country, region, daypart, item_id
