-- reads: panel
SELECT station, count(*) AS n,
       sqrt(avg((surface - surface_lag_1) * (surface - surface_lag_1))) AS rmse,
       CASE WHEN regr_syy(surface, surface) = 0
            THEN CASE WHEN sum((surface - surface_lag_1) * (surface - surface_lag_1)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((surface - surface_lag_1) * (surface - surface_lag_1)) / regr_syy(surface, surface)
       END AS r2
FROM panel WHERE surface IS NOT NULL GROUP BY station
