WITH a AS (
  SELECT country, region, daypart, actor_id AS actor, count(DISTINCT item_id) AS items, count(*) AS rows,
         count(DISTINCT item_id) * (count(DISTINCT item_id) - 1) // 2 AS pairs
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, actor_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country, region, daypart ORDER BY items DESC, actor) AS rank,
         sum(pairs) OVER (PARTITION BY country, region, daypart) AS total
  FROM a
)
SELECT country, region, daypart, CAST(rank AS INTEGER) AS rank, actor, items, rows, CAST(pairs AS BIGINT) AS pairs,
       CASE WHEN total > 0 THEN pairs / total END AS share_of_pairs
FROM r WHERE rank <= 10
