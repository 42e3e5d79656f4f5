SELECT hhmmss,
       CASE WHEN hhmmss >= 40000 AND hhmmss < 110000 THEN 'morning'
            WHEN hhmmss >= 110000 AND hhmmss < 140000 THEN 'lunch'
            WHEN hhmmss >= 140000 AND hhmmss < 170000 THEN 'afternoon'
            WHEN hhmmss >= 170000 AND hhmmss < 230000 THEN 'evening'
            ELSE 'night' END AS daypart,
       count(*) AS lines
FROM pos_lines GROUP BY hhmmss
