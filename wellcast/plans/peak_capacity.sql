-- reads: panel, forecast_year_summary
WITH p AS (
    SELECT station, avg(max_value) AS peak_mean FROM forecast_year_summary
    WHERE station IN (SELECT station FROM forecast_year_summary WHERE n_months > 0
                      GROUP BY station HAVING count(DISTINCT year) = 2)
    GROUP BY station
),
h AS (SELECT station, avg(surface) AS hm FROM panel GROUP BY station)
SELECT p.station, p.peak_mean,
       CASE WHEN h.hm IS NOT NULL AND h.hm <> 0 THEN (p.peak_mean - h.hm) / h.hm * 100 END AS peak_excess_pct,
       CASE WHEN h.hm IS NULL THEN p.peak_mean ELSE greatest(p.peak_mean, h.hm) END AS planning_capacity
FROM p LEFT JOIN h USING (station)
