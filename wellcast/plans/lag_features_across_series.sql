-- reads: panel
WITH lagged AS (
    SELECT station, station_encoded, date,
           lag(surface, 1) OVER (PARTITION BY station ORDER BY date) AS l1,
           lag(surface, 2) OVER (PARTITION BY station ORDER BY date) AS l2
    FROM panel
)
SELECT station, date,
       coalesce(last_value(l1 IGNORE NULLS) OVER w, 0.0) AS surface_lag_1,
       coalesce(last_value(l2 IGNORE NULLS) OVER w, 0.0) AS surface_lag_2
FROM lagged
WINDOW w AS (ORDER BY station_encoded, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
