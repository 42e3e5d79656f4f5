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
), edges AS (
WITH ev AS (
  SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text AS day,
         count(*) AS m, count(*) AS raw, any_value(coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0)) AS age
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, item_id, actor_id, day_text
), w AS (
  SELECT *, exp(-0.0 * age) AS w FROM ev
), tot AS (
  SELECT country, region, daypart, item, sum(m * w) AS total FROM w GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, sum(b.m * b.w) AS i
  FROM w a JOIN w b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.day IS NOT DISTINCT FROM b.day AND a.item <> b.item
  GROUP BY ALL
), e AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         i.i / (ta.total + tb.total - i.i) AS jaccard, i.i AS intersection_size,
         ta.total + tb.total - i.i AS union_size
  FROM i
  JOIN tot ta ON i.country IS NOT DISTINCT FROM ta.country AND i.region IS NOT DISTINCT FROM ta.region
           AND i.daypart IS NOT DISTINCT FROM ta.daypart AND i.item_a = ta.item
  JOIN tot tb ON i.country IS NOT DISTINCT FROM tb.country AND i.region IS NOT DISTINCT FROM tb.region
           AND i.daypart IS NOT DISTINCT FROM tb.daypart AND i.item_b = tb.item
)
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) AND intersection_size > 1
UNION ALL
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE, CAST(r AS DOUBLE), CAST(r AS DOUBLE)
FROM (SELECT country, region, daypart, item, sum(raw) AS r FROM ev GROUP BY ALL)
WHERE r > 1
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.jaccard) AS score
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
SELECT CAST(0.0 AS DOUBLE) AS alpha, count(*) AS cases,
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
), edges AS (
WITH ev AS (
  SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text AS day,
         count(*) AS m, count(*) AS raw, any_value(coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0)) AS age
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, item_id, actor_id, day_text
), w AS (
  SELECT *, exp(-0.01 * age) AS w FROM ev
), tot AS (
  SELECT country, region, daypart, item, sum(m * w) AS total FROM w GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, sum(b.m * b.w) AS i
  FROM w a JOIN w b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.day IS NOT DISTINCT FROM b.day AND a.item <> b.item
  GROUP BY ALL
), e AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         i.i / (ta.total + tb.total - i.i) AS jaccard, i.i AS intersection_size,
         ta.total + tb.total - i.i AS union_size
  FROM i
  JOIN tot ta ON i.country IS NOT DISTINCT FROM ta.country AND i.region IS NOT DISTINCT FROM ta.region
           AND i.daypart IS NOT DISTINCT FROM ta.daypart AND i.item_a = ta.item
  JOIN tot tb ON i.country IS NOT DISTINCT FROM tb.country AND i.region IS NOT DISTINCT FROM tb.region
           AND i.daypart IS NOT DISTINCT FROM tb.daypart AND i.item_b = tb.item
)
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) AND intersection_size > 1
UNION ALL
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE, CAST(r AS DOUBLE), CAST(r AS DOUBLE)
FROM (SELECT country, region, daypart, item, sum(raw) AS r FROM ev GROUP BY ALL)
WHERE r > 1
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.jaccard) AS score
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
SELECT CAST(0.01 AS DOUBLE) AS alpha, count(*) AS cases,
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
), edges AS (
WITH ev AS (
  SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text AS day,
         count(*) AS m, count(*) AS raw, any_value(coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0)) AS age
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, item_id, actor_id, day_text
), w AS (
  SELECT *, exp(-0.03 * age) AS w FROM ev
), tot AS (
  SELECT country, region, daypart, item, sum(m * w) AS total FROM w GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, sum(b.m * b.w) AS i
  FROM w a JOIN w b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.day IS NOT DISTINCT FROM b.day AND a.item <> b.item
  GROUP BY ALL
), e AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         i.i / (ta.total + tb.total - i.i) AS jaccard, i.i AS intersection_size,
         ta.total + tb.total - i.i AS union_size
  FROM i
  JOIN tot ta ON i.country IS NOT DISTINCT FROM ta.country AND i.region IS NOT DISTINCT FROM ta.region
           AND i.daypart IS NOT DISTINCT FROM ta.daypart AND i.item_a = ta.item
  JOIN tot tb ON i.country IS NOT DISTINCT FROM tb.country AND i.region IS NOT DISTINCT FROM tb.region
           AND i.daypart IS NOT DISTINCT FROM tb.daypart AND i.item_b = tb.item
)
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) AND intersection_size > 1
UNION ALL
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE, CAST(r AS DOUBLE), CAST(r AS DOUBLE)
FROM (SELECT country, region, daypart, item, sum(raw) AS r FROM ev GROUP BY ALL)
WHERE r > 1
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.jaccard) AS score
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
SELECT CAST(0.03 AS DOUBLE) AS alpha, count(*) AS cases,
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
), edges AS (
WITH ev AS (
  SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text AS day,
         count(*) AS m, count(*) AS raw, any_value(coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0)) AS age
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, item_id, actor_id, day_text
), w AS (
  SELECT *, exp(-0.1 * age) AS w FROM ev
), tot AS (
  SELECT country, region, daypart, item, sum(m * w) AS total FROM w GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, sum(b.m * b.w) AS i
  FROM w a JOIN w b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.day IS NOT DISTINCT FROM b.day AND a.item <> b.item
  GROUP BY ALL
), e AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         i.i / (ta.total + tb.total - i.i) AS jaccard, i.i AS intersection_size,
         ta.total + tb.total - i.i AS union_size
  FROM i
  JOIN tot ta ON i.country IS NOT DISTINCT FROM ta.country AND i.region IS NOT DISTINCT FROM ta.region
           AND i.daypart IS NOT DISTINCT FROM ta.daypart AND i.item_a = ta.item
  JOIN tot tb ON i.country IS NOT DISTINCT FROM tb.country AND i.region IS NOT DISTINCT FROM tb.region
           AND i.daypart IS NOT DISTINCT FROM tb.daypart AND i.item_b = tb.item
)
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) AND intersection_size > 1
UNION ALL
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE, CAST(r AS DOUBLE), CAST(r AS DOUBLE)
FROM (SELECT country, region, daypart, item, sum(raw) AS r FROM ev GROUP BY ALL)
WHERE r > 1
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.jaccard) AS score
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
SELECT CAST(0.1 AS DOUBLE) AS alpha, count(*) AS cases,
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
), edges AS (
WITH ev AS (
  SELECT country, region, daypart, item_id AS item, actor_id AS actor, day_text AS day,
         count(*) AS m, count(*) AS raw, any_value(coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0)) AS age
  FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY country, region, daypart, item_id, actor_id, day_text
), w AS (
  SELECT *, exp(-0.3 * age) AS w FROM ev
), tot AS (
  SELECT country, region, daypart, item, sum(m * w) AS total FROM w GROUP BY ALL
), i AS (
  SELECT a.country, a.region, a.daypart, a.item AS item_a, b.item AS item_b, sum(b.m * b.w) AS i
  FROM w a JOIN w b ON a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region AND a.daypart IS NOT DISTINCT FROM b.daypart AND a.actor = b.actor AND a.day IS NOT DISTINCT FROM b.day AND a.item <> b.item
  GROUP BY ALL
), e AS (
  SELECT i.country, i.region, i.daypart, i.item_a, i.item_b,
         i.i / (ta.total + tb.total - i.i) AS jaccard, i.i AS intersection_size,
         ta.total + tb.total - i.i AS union_size
  FROM i
  JOIN tot ta ON i.country IS NOT DISTINCT FROM ta.country AND i.region IS NOT DISTINCT FROM ta.region
           AND i.daypart IS NOT DISTINCT FROM ta.daypart AND i.item_a = ta.item
  JOIN tot tb ON i.country IS NOT DISTINCT FROM tb.country AND i.region IS NOT DISTINCT FROM tb.region
           AND i.daypart IS NOT DISTINCT FROM tb.daypart AND i.item_b = tb.item
)
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) AND intersection_size > 1
UNION ALL
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE, CAST(r AS DOUBLE), CAST(r AS DOUBLE)
FROM (SELECT country, region, daypart, item, sum(raw) AS r FROM ev GROUP BY ALL)
WHERE r > 1
), seeds AS (
  SELECT tx_id, country, region, daypart, seeds, unnest(seeds) AS seed FROM cases
), scores AS (
  SELECT s.tx_id, e.item_b AS item, sum(e.jaccard) AS score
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
SELECT CAST(0.3 AS DOUBLE) AS alpha, count(*) AS cases,
       avg(CASE WHEN position > 0 THEN 1.0 / position ELSE 0.0 END) AS mrr
FROM hits)
)
SELECT alpha, cases, mrr,
       alpha = (SELECT alpha FROM results ORDER BY mrr DESC, alpha LIMIT 1) AS best
FROM results
