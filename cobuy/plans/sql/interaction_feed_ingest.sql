WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM feed_text WHERE suffix(path, '.csv')
), f AS (
  SELECT path, line_no, string_split(t, ',') AS f FROM l WHERE t <> ''
)
SELECT path, line_no, f[1] AS country, f[2] AS region, f[3] AS actor, f[4] AS item,
       CAST(f[5] AS INTEGER) AS purchases, f[6] AS daypart
FROM f
WHERE len(f) >= 6 AND regexp_matches(f[5], '^[+-]?[0-9]+$') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
