-- The prepared panel: one row per station and month from raw return lines.
WITH lines AS (
    -- copies share (submission_id, line_no); keep one of each
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY submission_id, line_no) AS rn FROM readings
    ) WHERE rn = 1
),
filled AS (
    SELECT submission_id, line_no, received_at,
           last_value(station IGNORE NULLS) OVER w AS station,
           last_value(year IGNORE NULLS) OVER w AS year,
           CASE trim(month, E' \t\r\n')
                WHEN 'Jan' THEN 0 WHEN 'Feb' THEN 1 WHEN 'Mar' THEN 2 WHEN 'Apr' THEN 3
                WHEN 'May' THEN 4 WHEN 'Jun' THEN 5 WHEN 'Jul' THEN 6 WHEN 'Aug' THEN 7
                WHEN 'Sep' THEN 8 WHEN 'Oct' THEN 9 WHEN 'Nov' THEN 10 WHEN 'Dec' THEN 11
           END AS month,
           CASE WHEN isnan(surface) THEN NULL ELSE surface END AS surface,
           CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS borehole
    FROM lines
    WINDOW w AS (PARTITION BY submission_id ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
latest AS (
    SELECT * FROM filled
    WHERE station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, year, month
                               ORDER BY received_at DESC, submission_id DESC, line_no DESC) = 1
),
series AS (
    SELECT station, year, month,
           last_value(surface IGNORE NULLS) OVER s AS surface,
           last_value(borehole IGNORE NULLS) OVER s AS borehole
    FROM latest
    WINDOW s AS (PARTITION BY station ORDER BY year, month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT station,
       CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month,
       surface, borehole,
       CAST(dense_rank() OVER (ORDER BY station) - 1 AS INTEGER) AS station_encoded,
       coalesce(lag(surface, 1) OVER (PARTITION BY station ORDER BY year, month), 0.0) AS surface_lag_1,
       coalesce(lag(surface, 2) OVER (PARTITION BY station ORDER BY year, month), 0.0) AS surface_lag_2,
       make_date(year, month + 1, 1) AS date
FROM series
