SELECT trans_date, count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT store_country, store_region, guest_id, tx_stamp, prod_num, line_qty, trans_date, hhmmss, loaded_at,
             count(*) AS n
      FROM pos_lines GROUP BY ALL HAVING count(*) >= 2) g
GROUP BY trans_date
