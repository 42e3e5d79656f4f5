SELECT trans_date, count(*) AS lines,
       count(*) FILTER (WHERE lag > 1) AS late_lines, count(*) FILTER (WHERE lag > 7) AS very_late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT trans_date, datediff('day', trans_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag FROM pos_lines)
GROUP BY trans_date
