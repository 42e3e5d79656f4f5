WITH results AS (
SELECT * FROM (
WITH cases AS (
SELECT tx_id, country, region, customer_id, daypart, basket_size, list_min(items) AS held_out,
       list_filter(items, lambda x: x <> list_min(items)) AS seeds
FROM (
SELECT tx_id,
       arg_max(country, line_no) AS country, arg_max(region, line_no) AS region,
       arg_max(customer_id, line_no) AS customer_id, arg_max(daypart, line_no) AS daypart,
       list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_lines WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY tx_id
) WHERE basket_size BETWEEN 2 AND 3
), measured AS (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM v GROUP BY ALL
), seg AS (
  SELECT country, region, daypart, count(DISTINCT actor) AS segment_actors FROM v GROUP BY ALL
), j AS (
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
)
SELECT j.country, j.region, j.daypart, j.item_a, j.item_b, CAST(j.intersection_size AS BIGINT) AS shared, j.jaccard,
       j.intersection_size / sqrt(na.n * nb.n) AS cosine,
       j.intersection_size / least(na.n, nb.n) AS overlap,
       j.intersection_size * s.segment_actors / (na.n * nb.n) AS lift
FROM j
JOIN n na ON j.country IS NOT DISTINCT FROM na.country AND j.region IS NOT DISTINCT FROM na.region
         AND j.daypart IS NOT DISTINCT FROM na.daypart AND j.item_a = na.item
JOIN n nb ON j.country IS NOT DISTINCT FROM nb.country AND j.region IS NOT DISTINCT FROM nb.region
         AND j.daypart IS NOT DISTINCT FROM nb.daypart AND j.item_b = nb.item
JOIN seg s ON j.country IS NOT DISTINCT FROM s.country AND j.region IS NOT DISTINCT FROM s.region
          AND j.daypart IS NOT DISTINCT FROM s.daypart
WHERE j.intersection_size > 1
), edges AS (
  SELECT country, region, daypart, item_a, item_b, jaccard AS score FROM measured
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.score) AS score
  FROM (SELECT DISTINCT * FROM seeds WHERE seed IS NOT NULL) s
  JOIN edges e ON e.country = s.country AND e.region = s.region AND e.daypart = s.daypart AND e.item_a = s.seed
  WHERE NOT list_contains(s.seeds, e.item_b)
  GROUP BY s.tx_id, e.item_b
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY round(score, 9) DESC, item) AS rank FROM scores
  ) WHERE rank <= 10
), hits AS (
  SELECT c.tx_id, coalesce(min(r.rank), 0) AS position
  FROM cases c LEFT JOIN ranked r ON r.tx_id = c.tx_id AND r.item = c.held_out
  GROUP BY c.tx_id
)
SELECT 'jaccard' AS measure, 0 AS ord, count(*) AS cases,
       avg(CASE WHEN position > 0 THEN 1.0 / position ELSE 0.0 END) AS mrr
FROM hits)
UNION ALL
SELECT * FROM (
WITH cases AS (
SELECT tx_id, country, region, customer_id, daypart, basket_size, list_min(items) AS held_out,
       list_filter(items, lambda x: x <> list_min(items)) AS seeds
FROM (
SELECT tx_id,
       arg_max(country, line_no) AS country, arg_max(region, line_no) AS region,
       arg_max(customer_id, line_no) AS customer_id, arg_max(daypart, line_no) AS daypart,
       list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_lines WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY tx_id
) WHERE basket_size BETWEEN 2 AND 3
), measured AS (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM v GROUP BY ALL
), seg AS (
  SELECT country, region, daypart, count(DISTINCT actor) AS segment_actors FROM v GROUP BY ALL
), j AS (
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
)
SELECT j.country, j.region, j.daypart, j.item_a, j.item_b, CAST(j.intersection_size AS BIGINT) AS shared, j.jaccard,
       j.intersection_size / sqrt(na.n * nb.n) AS cosine,
       j.intersection_size / least(na.n, nb.n) AS overlap,
       j.intersection_size * s.segment_actors / (na.n * nb.n) AS lift
FROM j
JOIN n na ON j.country IS NOT DISTINCT FROM na.country AND j.region IS NOT DISTINCT FROM na.region
         AND j.daypart IS NOT DISTINCT FROM na.daypart AND j.item_a = na.item
JOIN n nb ON j.country IS NOT DISTINCT FROM nb.country AND j.region IS NOT DISTINCT FROM nb.region
         AND j.daypart IS NOT DISTINCT FROM nb.daypart AND j.item_b = nb.item
JOIN seg s ON j.country IS NOT DISTINCT FROM s.country AND j.region IS NOT DISTINCT FROM s.region
          AND j.daypart IS NOT DISTINCT FROM s.daypart
WHERE j.intersection_size > 1
), edges AS (
  SELECT country, region, daypart, item_a, item_b, cosine AS score FROM measured
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.score) AS score
  FROM (SELECT DISTINCT * FROM seeds WHERE seed IS NOT NULL) s
  JOIN edges e ON e.country = s.country AND e.region = s.region AND e.daypart = s.daypart AND e.item_a = s.seed
  WHERE NOT list_contains(s.seeds, e.item_b)
  GROUP BY s.tx_id, e.item_b
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY round(score, 9) DESC, item) AS rank FROM scores
  ) WHERE rank <= 10
), hits AS (
  SELECT c.tx_id, coalesce(min(r.rank), 0) AS position
  FROM cases c LEFT JOIN ranked r ON r.tx_id = c.tx_id AND r.item = c.held_out
  GROUP BY c.tx_id
)
SELECT 'cosine' AS measure, 1 AS ord, count(*) AS cases,
       avg(CASE WHEN position > 0 THEN 1.0 / position ELSE 0.0 END) AS mrr
FROM hits)
UNION ALL
SELECT * FROM (
WITH cases AS (
SELECT tx_id, country, region, customer_id, daypart, basket_size, list_min(items) AS held_out,
       list_filter(items, lambda x: x <> list_min(items)) AS seeds
FROM (
SELECT tx_id,
       arg_max(country, line_no) AS country, arg_max(region, line_no) AS region,
       arg_max(customer_id, line_no) AS customer_id, arg_max(daypart, line_no) AS daypart,
       list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_lines WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY tx_id
) WHERE basket_size BETWEEN 2 AND 3
), measured AS (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM v GROUP BY ALL
), seg AS (
  SELECT country, region, daypart, count(DISTINCT actor) AS segment_actors FROM v GROUP BY ALL
), j AS (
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
)
SELECT j.country, j.region, j.daypart, j.item_a, j.item_b, CAST(j.intersection_size AS BIGINT) AS shared, j.jaccard,
       j.intersection_size / sqrt(na.n * nb.n) AS cosine,
       j.intersection_size / least(na.n, nb.n) AS overlap,
       j.intersection_size * s.segment_actors / (na.n * nb.n) AS lift
FROM j
JOIN n na ON j.country IS NOT DISTINCT FROM na.country AND j.region IS NOT DISTINCT FROM na.region
         AND j.daypart IS NOT DISTINCT FROM na.daypart AND j.item_a = na.item
JOIN n nb ON j.country IS NOT DISTINCT FROM nb.country AND j.region IS NOT DISTINCT FROM nb.region
         AND j.daypart IS NOT DISTINCT FROM nb.daypart AND j.item_b = nb.item
JOIN seg s ON j.country IS NOT DISTINCT FROM s.country AND j.region IS NOT DISTINCT FROM s.region
          AND j.daypart IS NOT DISTINCT FROM s.daypart
WHERE j.intersection_size > 1
), edges AS (
  SELECT country, region, daypart, item_a, item_b, overlap AS score FROM measured
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.score) AS score
  FROM (SELECT DISTINCT * FROM seeds WHERE seed IS NOT NULL) s
  JOIN edges e ON e.country = s.country AND e.region = s.region AND e.daypart = s.daypart AND e.item_a = s.seed
  WHERE NOT list_contains(s.seeds, e.item_b)
  GROUP BY s.tx_id, e.item_b
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY round(score, 9) DESC, item) AS rank FROM scores
  ) WHERE rank <= 10
), hits AS (
  SELECT c.tx_id, coalesce(min(r.rank), 0) AS position
  FROM cases c LEFT JOIN ranked r ON r.tx_id = c.tx_id AND r.item = c.held_out
  GROUP BY c.tx_id
)
SELECT 'overlap' AS measure, 2 AS ord, count(*) AS cases,
       avg(CASE WHEN position > 0 THEN 1.0 / position ELSE 0.0 END) AS mrr
FROM hits)
UNION ALL
SELECT * FROM (
WITH cases AS (
SELECT tx_id, country, region, customer_id, daypart, basket_size, list_min(items) AS held_out,
       list_filter(items, lambda x: x <> list_min(items)) AS seeds
FROM (
SELECT tx_id,
       arg_max(country, line_no) AS country, arg_max(region, line_no) AS region,
       arg_max(customer_id, line_no) AS customer_id, arg_max(daypart, line_no) AS daypart,
       list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_lines WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY tx_id
) WHERE basket_size BETWEEN 2 AND 3
), measured AS (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item_id AS item, actor_id AS actor
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT country, region, daypart, item, count(*) AS n FROM v GROUP BY ALL
), seg AS (
  SELECT country, region, daypart, count(DISTINCT actor) AS segment_actors FROM v GROUP BY ALL
), j AS (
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
)
SELECT j.country, j.region, j.daypart, j.item_a, j.item_b, CAST(j.intersection_size AS BIGINT) AS shared, j.jaccard,
       j.intersection_size / sqrt(na.n * nb.n) AS cosine,
       j.intersection_size / least(na.n, nb.n) AS overlap,
       j.intersection_size * s.segment_actors / (na.n * nb.n) AS lift
FROM j
JOIN n na ON j.country IS NOT DISTINCT FROM na.country AND j.region IS NOT DISTINCT FROM na.region
         AND j.daypart IS NOT DISTINCT FROM na.daypart AND j.item_a = na.item
JOIN n nb ON j.country IS NOT DISTINCT FROM nb.country AND j.region IS NOT DISTINCT FROM nb.region
         AND j.daypart IS NOT DISTINCT FROM nb.daypart AND j.item_b = nb.item
JOIN seg s ON j.country IS NOT DISTINCT FROM s.country AND j.region IS NOT DISTINCT FROM s.region
          AND j.daypart IS NOT DISTINCT FROM s.daypart
WHERE j.intersection_size > 1
), edges AS (
  SELECT country, region, daypart, item_a, item_b, lift AS score FROM measured
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.score) AS score
  FROM (SELECT DISTINCT * FROM seeds WHERE seed IS NOT NULL) s
  JOIN edges e ON e.country = s.country AND e.region = s.region AND e.daypart = s.daypart AND e.item_a = s.seed
  WHERE NOT list_contains(s.seeds, e.item_b)
  GROUP BY s.tx_id, e.item_b
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY round(score, 9) DESC, item) AS rank FROM scores
  ) WHERE rank <= 10
), hits AS (
  SELECT c.tx_id, coalesce(min(r.rank), 0) AS position
  FROM cases c LEFT JOIN ranked r ON r.tx_id = c.tx_id AND r.item = c.held_out
  GROUP BY c.tx_id
)
SELECT 'lift' AS measure, 3 AS ord, count(*) AS cases,
       avg(CASE WHEN position > 0 THEN 1.0 / position ELSE 0.0 END) AS mrr
FROM hits)
)
SELECT measure, cases, mrr,
       measure = (SELECT measure FROM results ORDER BY mrr DESC, ord LIMIT 1) AS best
FROM results
