WITH lines AS (
  SELECT station, year, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], trim(month, E' \t\r\n')) - 1 AS month,
         CASE WHEN isnan(surface) THEN NULL ELSE surface END AS surface, CASE WHEN isnan(borehole) THEN NULL ELSE borehole END AS borehole,
         submission_id, line_no, received_at
  FROM readings WHERE station IS NOT NULL AND year IS NOT NULL
), instants AS (
  SELECT * FROM lines WHERE month >= 0
  QUALIFY row_number() OVER (PARTITION BY station, year, month, received_at ORDER BY submission_id DESC, line_no DESC) = 1
), changes AS (
  SELECT *, row_number() OVER w = 1 OR surface IS DISTINCT FROM lag(surface) OVER w OR borehole IS DISTINCT FROM lag(borehole) OVER w AS starts
  FROM instants WINDOW w AS (PARTITION BY station, year, month ORDER BY received_at)
)
SELECT station, year, CAST(month AS INT) AS month, CAST(row_number() OVER w AS INT) AS version, surface, borehole, submission_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WHERE starts WINDOW w AS (PARTITION BY station, year, month ORDER BY received_at)
