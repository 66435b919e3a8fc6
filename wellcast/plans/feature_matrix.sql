-- reads: panel
-- Min-max scaled features with bounds over all panel rows (0.0 for a constant feature).
SELECT station, date,
       CASE WHEN month IS NULL THEN NULL WHEN max(month) OVER () = min(month) OVER () THEN 0.0
            ELSE (month - min(month) OVER ()) / CAST(max(month) OVER () - min(month) OVER () AS DOUBLE) END AS f_month,
       CASE WHEN year IS NULL THEN NULL WHEN max(year) OVER () = min(year) OVER () THEN 0.0
            ELSE (year - min(year) OVER ()) / CAST(max(year) OVER () - min(year) OVER () AS DOUBLE) END AS f_year,
       CASE WHEN station_encoded IS NULL THEN NULL WHEN max(station_encoded) OVER () = min(station_encoded) OVER () THEN 0.0
            ELSE (station_encoded - min(station_encoded) OVER ())
                 / CAST(max(station_encoded) OVER () - min(station_encoded) OVER () AS DOUBLE) END AS f_station,
       CASE WHEN borehole IS NULL THEN NULL WHEN max(borehole) OVER () = min(borehole) OVER () THEN 0.0
            ELSE (borehole - min(borehole) OVER ()) / (max(borehole) OVER () - min(borehole) OVER ()) END AS f_borehole,
       CASE WHEN surface_lag_1 IS NULL THEN NULL WHEN max(surface_lag_1) OVER () = min(surface_lag_1) OVER () THEN 0.0
            ELSE (surface_lag_1 - min(surface_lag_1) OVER ())
                 / (max(surface_lag_1) OVER () - min(surface_lag_1) OVER ()) END AS f_lag_1,
       CASE WHEN surface_lag_2 IS NULL THEN NULL WHEN max(surface_lag_2) OVER () = min(surface_lag_2) OVER () THEN 0.0
            ELSE (surface_lag_2 - min(surface_lag_2) OVER ())
                 / (max(surface_lag_2) OVER () - min(surface_lag_2) OVER ()) END AS f_lag_2,
       surface AS label
FROM panel
