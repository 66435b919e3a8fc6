-- reads: panel
SELECT station, count(*) AS n, count(*) >= 2 AS can_forecast,
       count(*) >= 24 AND count(surface) = count(*) AS can_decompose
FROM panel GROUP BY station
