-- reads: panel
SELECT station, station_encoded, date AS last_date, year AS last_year, surface, borehole, surface_lag_1
FROM panel QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC) = 1
