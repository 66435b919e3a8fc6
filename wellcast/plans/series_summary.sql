-- reads: panel
SELECT station, min(year) AS first_year, max(year) AS last_year,
       CAST(max(year) - min(year) + 1 AS INTEGER) AS span_years,
       count(*) AS n_rows, avg(surface) AS surface_mean, avg(borehole) AS borehole_mean
FROM panel GROUP BY station
