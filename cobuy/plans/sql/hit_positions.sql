WITH chosen AS (
  SELECT tx_id, arg_max(reply, (served_at, reply)) AS reply
  FROM served_recs WHERE status = 200 AND reply IS NOT NULL GROUP BY tx_id
), cases AS (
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
), hits AS (
  SELECT c.tx_id, c.basket_size, c.held_out,
         CAST(CASE WHEN r.reply = '' THEN 0 ELSE coalesce(list_position(string_split(r.reply, ';'), c.held_out), 0) END AS BIGINT) AS position
  FROM cases c JOIN chosen r USING (tx_id)
)
SELECT * FROM hits
