-- reads: ingest_return_files, upsert_latest_readings
WITH last AS (
  SELECT * FROM ingest_return_files WHERE station IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station, year, month ORDER BY upload_id DESC, line_no DESC) = 1
)
SELECT u.station, u.year, u.month, u.upload_id, u.line_no, u.surface, u.borehole, c.surface AS current_surface, c.borehole AS current_borehole,
       CASE WHEN c.station IS NULL THEN 'new'
            WHEN u.surface IS NOT DISTINCT FROM c.surface AND u.borehole IS NOT DISTINCT FROM c.borehole THEN 'same' ELSE 'changed' END AS status
FROM last u LEFT JOIN upsert_latest_readings c ON u.station = c.station AND u.year = c.year AND u.month = c.month
