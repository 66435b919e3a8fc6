WITH v AS (
    SELECT DISTINCT submission_id, line_no, station, year,
           CASE trim(month, E' \t\r\n')
                WHEN 'Jan' THEN 0 WHEN 'Feb' THEN 1 WHEN 'Mar' THEN 2 WHEN 'Apr' THEN 3
                WHEN 'May' THEN 4 WHEN 'Jun' THEN 5 WHEN 'Jul' THEN 6 WHEN 'Aug' THEN 7
                WHEN 'Sep' THEN 8 WHEN 'Oct' THEN 9 WHEN 'Nov' THEN 10 WHEN 'Dec' THEN 11 END AS month,
           CASE WHEN isnan(surface) THEN NULL ELSE surface END AS surface,
           CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS borehole,
           CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
    FROM readings
)
SELECT station, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, surface, borehole,
       submission_id, line_no, received_at
FROM v WHERE station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, year, month
                           ORDER BY received_at DESC, submission_id DESC, line_no DESC) = 1
