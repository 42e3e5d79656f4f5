SELECT hhmmss,
       CASE WHEN hhmmss < 110000 THEN 'morning'
            WHEN hhmmss < 143000 THEN 'midday'
            WHEN hhmmss < 180000 THEN 'evening'
            ELSE 'night' END AS daypart,
       count(*) AS lines
FROM pos_lines GROUP BY hhmmss
