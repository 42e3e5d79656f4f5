SELECT country, region, daypart, item_id AS item, sum(exp(-0.0 * coalesce(datediff('day', CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(day_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END, DATE '2026-06-30'), 0))) AS weight, count(*) AS rows
FROM interaction_log WHERE actor_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY country, region, daypart, item_id
