WITH lines AS (
    SELECT DISTINCT submission_id, line_no, station, year,
           CASE trim(month, E' \t\r\n')
                WHEN 'Jan' THEN 0 WHEN 'Feb' THEN 1 WHEN 'Mar' THEN 2 WHEN 'Apr' THEN 3
                WHEN 'May' THEN 4 WHEN 'Jun' THEN 5 WHEN 'Jul' THEN 6 WHEN 'Aug' THEN 7
                WHEN 'Sep' THEN 8 WHEN 'Oct' THEN 9 WHEN 'Nov' THEN 10 WHEN 'Dec' THEN 11 END AS month,
           CASE WHEN isnan(surface) THEN NULL ELSE surface END AS surface,
           CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS borehole,
           received_at
    FROM readings
),
valid AS (SELECT * FROM lines WHERE station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station, year, month ORDER BY received_at, submission_id, line_no) AS r_first,
              row_number() OVER (PARTITION BY station, year, month
                                 ORDER BY received_at DESC, submission_id DESC, line_no DESC) AS r_last,
              count(DISTINCT submission_id) OVER (PARTITION BY station, year, month) AS files
    FROM valid
)
SELECT f.station, CAST(f.year AS INTEGER) AS year, CAST(f.month AS INTEGER) AS month, f.files,
       f.surface AS first_surface, f.borehole AS first_borehole,
       l.surface AS latest_surface, l.borehole AS latest_borehole,
       NOT (f.surface IS NOT DISTINCT FROM l.surface AND f.borehole IS NOT DISTINCT FROM l.borehole) AS changed
FROM ranked f JOIN ranked l ON f.station = l.station AND f.year = l.year AND f.month = l.month
WHERE f.r_first = 1 AND l.r_last = 1 AND f.files >= 2
