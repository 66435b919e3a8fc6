-- reads: panel
WITH s AS (
    SELECT station, CASE WHEN count(surface) < 2 THEN NULL WHEN max(surface) = min(surface) THEN 0.0 ELSE regr_slope(surface, t) END AS ss, CASE WHEN count(borehole) < 2 THEN NULL WHEN max(borehole) = min(borehole) THEN 0.0 ELSE regr_slope(borehole, t) END AS bs,
           avg(surface) AS m, stddev_samp(surface) AS sd
    FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date) - 1 AS t FROM panel)
    GROUP BY station
)
SELECT station, 1 AS ordinal, 'surface_trend' AS code,
       CASE WHEN ss > 0 THEN 'increasing' ELSE 'decreasing' END AS label FROM s
UNION ALL
SELECT station, 2, 'borehole_trend', CASE WHEN bs > 0 THEN 'increasing' ELSE 'decreasing' END FROM s
UNION ALL
SELECT station, 3, 'surface_variability',
       CASE WHEN (m = 0 AND sd > 0) OR (m <> 0 AND sd / m > 0.3) THEN 'high' ELSE 'stable' END FROM s
