-- reads: panel
SELECT station, count(*) AS n_rows FROM panel
WHERE station NOT IN (SELECT station FROM plants WHERE station IS NOT NULL)
GROUP BY station
