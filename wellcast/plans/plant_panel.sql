WITH names AS (
  SELECT lower(trim(station, E' \t\r\n')) AS name, count(*) AS n, min(plant_id) AS plant_id FROM plants GROUP BY 1
), lines AS (
  SELECT plant_id, r.*, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], trim(month, E' \t\r\n')) AS m
  FROM readings r JOIN names ON lower(trim(station, E' \t\r\n')) = name AND n = 1 WHERE year IS NOT NULL
), latest AS (
  SELECT plant_id, make_date(year, m, 1) AS date, CASE WHEN isnan(surface) THEN NULL ELSE surface END AS s, CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS b
  FROM lines WHERE m > 0
  QUALIFY row_number() OVER (PARTITION BY plant_id, year, m ORDER BY received_at DESC, submission_id DESC, line_no DESC) = 1
), spine AS (
  SELECT plant_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) AS date FROM latest GROUP BY plant_id
)
SELECT plant_id, date, last_value(s IGNORE NULLS) OVER w AS surface, last_value(b IGNORE NULLS) OVER w AS borehole, latest.date IS NOT NULL AS reported
FROM spine LEFT JOIN latest USING (plant_id, date)
WINDOW w AS (PARTITION BY plant_id ORDER BY date ROWS UNBOUNDED PRECEDING)
