-- reads: panel, seasonal_extremes, trend_direction
WITH s AS (
    SELECT station, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
           avg(surface) AS surface_mean, avg(borehole) AS borehole_mean,
           CASE WHEN count(surface) < 2 THEN NULL WHEN max(surface) = min(surface) THEN 0.0 ELSE regr_slope(surface, t) END AS surface_slope, CASE WHEN count(borehole) < 2 THEN NULL WHEN max(borehole) = min(borehole) THEN 0.0 ELSE regr_slope(borehole, t) END AS borehole_slope,
           stddev_samp(surface) AS sd
    FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date) - 1 AS t FROM panel)
    GROUP BY station
)
SELECT s.station, first_year, last_year, n_rows, surface_mean, borehole_mean, surface_slope, borehole_slope,
       CASE WHEN surface_mean <> 0 THEN sd / surface_mean END AS cv,
       CASE WHEN (surface_mean = 0 AND sd > 0) OR (surface_mean <> 0 AND sd / surface_mean > 0.3)
            THEN 'high' ELSE 'stable' END AS variability_label,
       e.peak_month, e.trough_month, e.amplitude, d.direction AS trend_direction
FROM s LEFT JOIN seasonal_extremes e USING (station) LEFT JOIN trend_direction d USING (station)
