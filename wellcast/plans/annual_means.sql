-- reads: panel
SELECT station, year, avg(surface) AS surface_mean, avg(borehole) AS borehole_mean
FROM panel GROUP BY station, year
