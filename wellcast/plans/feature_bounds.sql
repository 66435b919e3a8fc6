-- reads: panel
SELECT * FROM (
    SELECT 'month' AS feature, CAST(min(month) AS DOUBLE) AS min_value, CAST(max(month) AS DOUBLE) AS max_value FROM panel
    UNION ALL SELECT 'year', min(year), max(year) FROM panel
    UNION ALL SELECT 'station_encoded', min(station_encoded), max(station_encoded) FROM panel
    UNION ALL SELECT 'borehole', min(borehole), max(borehole) FROM panel
    UNION ALL SELECT 'surface_lag_1', min(surface_lag_1), max(surface_lag_1) FROM panel
    UNION ALL SELECT 'surface_lag_2', min(surface_lag_2), max(surface_lag_2) FROM panel
)
