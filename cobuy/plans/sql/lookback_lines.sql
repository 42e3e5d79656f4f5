SELECT * FROM pos_lines
WHERE trans_date > (SELECT max(trans_date) FROM pos_lines) - INTERVAL 30 DAY
