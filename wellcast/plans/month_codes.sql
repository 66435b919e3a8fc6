SELECT month AS month_text,
       CAST(CASE trim(month, E' \t\r\n')
            WHEN 'Jan' THEN 0 WHEN 'Feb' THEN 1 WHEN 'Mar' THEN 2 WHEN 'Apr' THEN 3
            WHEN 'May' THEN 4 WHEN 'Jun' THEN 5 WHEN 'Jul' THEN 6 WHEN 'Aug' THEN 7
            WHEN 'Sep' THEN 8 WHEN 'Oct' THEN 9 WHEN 'Nov' THEN 10 WHEN 'Dec' THEN 11 END AS INTEGER) AS month
FROM (SELECT DISTINCT month FROM readings)
