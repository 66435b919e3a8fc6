-- reads: panel
SELECT * FROM panel ORDER BY station_encoded, year, month
