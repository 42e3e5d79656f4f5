WITH chosen AS (
  SELECT tx_id, arg_max(reply, (served_at, reply)) AS reply
  FROM served_recs WHERE status = 200 AND reply IS NOT NULL GROUP BY tx_id
)
SELECT tx_id, CAST(pos AS INTEGER) AS rank, item
FROM (SELECT tx_id, unnest(string_split(reply, ';')) AS item, generate_subscripts(string_split(reply, ';'), 1) AS pos
      FROM chosen WHERE reply <> '')
