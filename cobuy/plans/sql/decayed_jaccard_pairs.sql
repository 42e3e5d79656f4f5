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
SELECT * FROM e WHERE jaccard > 0 AND isfinite(jaccard) 

