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
  SELECT c.tx_id, c.basket_size, CAST(coalesce(min(r.rank), 0) AS BIGINT) AS position
  FROM cases c LEFT JOIN ranked r ON r.tx_id = c.tx_id AND r.item = c.held_out
  GROUP BY c.tx_id, c.basket_size
), hist AS (
  SELECT basket_size, position, count(*) AS hits, sum(count(*)) OVER (PARTITION BY basket_size) AS total
  FROM hits GROUP BY basket_size, position
), mrr AS (
  SELECT basket_size,
         sum(CASE WHEN position > 0 THEN hits / position ELSE 0 END) / sum(hits) AS mrr,
         sum(CASE WHEN position > 0 THEN (hits - 1) / position ELSE 0 END) / sum(hits) AS mrr_legacy
  FROM hist GROUP BY basket_size
)
SELECT h.basket_size, h.position, h.hits / h.total AS share, h.hits, CAST(h.total AS BIGINT) AS total, m.mrr, m.mrr_legacy
FROM hist h JOIN mrr m USING (basket_size)
