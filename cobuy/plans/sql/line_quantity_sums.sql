SELECT store_country, store_region, guest_id, tx_stamp, prod_num, trans_date, hhmmss,
       CAST(sum(line_qty) AS BIGINT) AS qty, count(*) AS lines
FROM pos_lines
GROUP BY store_country, store_region, guest_id, tx_stamp, prod_num, trans_date, hhmmss
