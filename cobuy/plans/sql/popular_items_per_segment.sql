SELECT country, region, daypart, CAST(rank AS INTEGER) AS rank, item, customers, rows FROM (
  SELECT country, region, daypart, item_id AS item, count(DISTINCT actor_id) AS customers, count(*) AS rows,
         row_number() OVER (PARTITION BY country, region, daypart
                            ORDER BY count(DISTINCT actor_id) DESC, count(*) DESC, item_id) AS rank
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL AND item_id <> ''
  GROUP BY country, region, daypart, item_id
) WHERE rank <= 20
