WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM feed_text WHERE suffix(path, '.tsv') AND line_no <> 1
), f AS (
  SELECT path, line_no, string_split(t, chr(9)) AS f FROM l WHERE t <> ''
), v AS (
  SELECT path, line_no, len(f) AS n,
         CASE WHEN f[1] IN ('NULL', '') THEN NULL ELSE f[1] END AS store_country, CASE WHEN f[2] IN ('NULL', '') THEN NULL ELSE f[2] END AS store_region, CASE WHEN f[3] IN ('NULL', '') THEN NULL ELSE f[3] END AS guest_id, CASE WHEN f[4] IN ('NULL', '') THEN NULL ELSE f[4] END AS tx_stamp,
         CASE WHEN f[5] IN ('NULL', '') THEN NULL ELSE f[5] END AS prod_num, CASE WHEN f[6] IN ('NULL', '') THEN NULL ELSE f[6] END AS qty_text, CASE WHEN f[7] IN ('NULL', '') THEN NULL ELSE f[7] END AS day_text, CASE WHEN f[8] IN ('NULL', '') THEN NULL ELSE f[8] END AS time_text
  FROM f
)
SELECT path, line_no, store_country, store_region, guest_id, tx_stamp, prod_num,
       CAST(qty_text AS INTEGER) AS line_qty, CAST(day_text AS DATE) AS trans_date, CAST(time_text AS INTEGER) AS hhmmss
FROM v
WHERE n = 8
  AND (qty_text IS NULL OR (regexp_matches(qty_text, '^[+-]?[0-9]+$') AND TRY_CAST(qty_text AS INTEGER) IS NOT NULL))
  AND (time_text IS NULL OR (regexp_matches(time_text, '^[+-]?[0-9]+$') AND TRY_CAST(time_text AS INTEGER) IS NOT NULL))
  AND (day_text IS NULL OR (regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(day_text AS DATE) IS NOT NULL))
