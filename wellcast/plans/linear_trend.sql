-- reads: panel
SELECT station, CASE WHEN count(surface) < 2 THEN NULL WHEN max(surface) = min(surface) THEN 0.0 ELSE regr_slope(surface, t) END AS surface_slope, CASE WHEN count(borehole) < 2 THEN NULL WHEN max(borehole) = min(borehole) THEN 0.0 ELSE regr_slope(borehole, t) END AS borehole_slope
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date) - 1 AS t FROM panel)
GROUP BY station
