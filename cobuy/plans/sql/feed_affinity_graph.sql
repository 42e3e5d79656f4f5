WITH feed AS (
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM feed_text WHERE suffix(path, '.csv')
), f AS (
  SELECT path, line_no, string_split(t, ',') AS f FROM l WHERE t <> ''
)
SELECT path, line_no, f[1] AS country, f[2] AS region, f[3] AS actor, f[4] AS item,
       CAST(f[5] AS INTEGER) AS purchases, f[6] AS daypart
FROM f
WHERE len(f) >= 6 AND regexp_matches(f[5], '^[+-]?[0-9]+$') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
)
SELECT * FROM (
WITH v AS (
  SELECT DISTINCT country, region, daypart, item, actor
  FROM feed WHERE actor IS NOT NULL AND item IS NOT NULL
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
SELECT country, region, daypart, item AS item_a, item AS item_b, 1.0::DOUBLE AS jaccard,
       CAST(count(*) AS DOUBLE) AS intersection_size, CAST(count(*) AS DOUBLE) AS union_size
FROM feed WHERE actor IS NOT NULL AND item IS NOT NULL
GROUP BY country, region, daypart, item

) WHERE intersection_size > 100
