WITH lines AS (
    SELECT DISTINCT submission_id, line_no, station, year, month FROM readings
),
filled AS (
    SELECT submission_id, line_no,
           last_value(station IGNORE NULLS) OVER w AS station,
           last_value(year IGNORE NULLS) OVER w AS year,
           trim(month, E' \t\r\n') IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec') AS ok_month
    FROM lines
    WINDOW w AS (PARTITION BY submission_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT submission_id, line_no,
       CASE WHEN station IS NULL THEN 'missing_station' WHEN year IS NULL THEN 'missing_year' ELSE 'bad_month' END AS reason
FROM filled WHERE station IS NULL OR year IS NULL OR ok_month IS NOT TRUE
