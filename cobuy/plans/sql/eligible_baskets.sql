SELECT * FROM (
SELECT tx_id,
       arg_max(country, line_no) AS country, arg_max(region, line_no) AS region,
       arg_max(customer_id, line_no) AS customer_id, arg_max(daypart, line_no) AS daypart,
       list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_lines WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY tx_id
) WHERE basket_size BETWEEN 2 AND 3
