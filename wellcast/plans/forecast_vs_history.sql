-- reads: panel, forecast_year_summary
SELECT s.station, s.year, h.historical_mean, s.mean_value,
       CASE WHEN s.mean_value IS NULL THEN NULL
            WHEN h.historical_mean > 0 THEN (s.mean_value - h.historical_mean) / h.historical_mean * 100
            ELSE 0.0 END AS change_pct
FROM forecast_year_summary s
LEFT JOIN (SELECT station, avg(surface) AS historical_mean FROM panel GROUP BY station) h USING (station)
