-- reads: forecast_year_summary
SELECT station, year,
       CASE WHEN mean_value > 0 THEN (max_value - min_value) / mean_value * 100 ELSE 0.0 END AS swing_pct
FROM forecast_year_summary
WHERE station IN (SELECT station FROM forecast_year_summary WHERE n_months > 0
                  GROUP BY station HAVING count(DISTINCT year) = 2)
