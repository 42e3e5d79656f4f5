SELECT max(trans_date) AS latest_day FROM pos_lines
