-- reads: panel
SELECT station, year, 'surface' AS source, avg(surface) AS production FROM panel GROUP BY station, year
UNION ALL
SELECT station, year, 'borehole' AS source, avg(borehole) AS production FROM panel GROUP BY station, year
