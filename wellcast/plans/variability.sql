-- reads: panel
SELECT station, avg(surface) AS surface_mean, stddev_samp(surface) AS surface_std,
       CASE WHEN avg(surface) <> 0 THEN stddev_samp(surface) / avg(surface) END AS cv
FROM panel GROUP BY station
