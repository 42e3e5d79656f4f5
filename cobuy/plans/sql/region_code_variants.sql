WITH r AS (
  SELECT store_country, store_region, upper(trim(store_region)) AS normal, count(*) AS rows
  FROM pos_lines WHERE store_region IS NOT NULL GROUP BY store_country, store_region
)
SELECT store_country, store_region, normal, rows FROM r
WHERE (store_country, normal) IN (
  SELECT store_country, normal FROM r GROUP BY store_country, normal HAVING count(*) >= 2)
