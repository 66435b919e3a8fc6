WITH lines AS (
    SELECT DISTINCT submission_id, line_no, station, year, month,
           CASE WHEN isnan(surface) THEN NULL ELSE surface END AS surface,
           CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS borehole
    FROM readings
)
SELECT submission_id, line_no,
       last_value(station IGNORE NULLS) OVER w AS station,
       last_value(year IGNORE NULLS) OVER w AS year,
       last_value(month IGNORE NULLS) OVER w AS month,
       last_value(surface IGNORE NULLS) OVER w AS surface,
       last_value(borehole IGNORE NULLS) OVER w AS borehole
FROM lines
WINDOW w AS (ORDER BY submission_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
