WITH t AS (
  SELECT store_country, tx_stamp,
         CAST(count(DISTINCT CASE WHEN prod_num <> '' THEN prod_num END) AS INTEGER) AS basket_size
  FROM pos_lines GROUP BY store_country, tx_stamp
)
SELECT store_country, basket_size, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY store_country) AS share
FROM t GROUP BY store_country, basket_size
