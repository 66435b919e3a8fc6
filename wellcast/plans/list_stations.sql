-- reads: panel
SELECT DISTINCT station FROM panel ORDER BY station
