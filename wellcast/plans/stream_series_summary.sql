-- reads: upsert_latest_readings
SELECT station, count(*) AS n_months, min(make_date(year, month + 1, 1)) AS first_date,
       max(make_date(year, month + 1, 1)) AS last_date, avg(surface) AS surface_mean, avg(borehole) AS borehole_mean
FROM upsert_latest_readings GROUP BY station
