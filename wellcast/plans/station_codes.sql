-- reads: panel
SELECT station, CAST(dense_rank() OVER (ORDER BY station) - 1 AS INTEGER) AS station_code
FROM (SELECT DISTINCT station FROM panel)
