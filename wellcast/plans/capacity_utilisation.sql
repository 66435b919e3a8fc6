-- reads: panel
SELECT p.station, r.plant_id, p.year, count(*) AS n_months,
       avg(p.surface + p.borehole) AS mean_production, max(p.surface + p.borehole) AS peak_production,
       first(r.design_capacity) AS design_capacity,
       CASE WHEN first(r.design_capacity) <> 0
            THEN max(p.surface + p.borehole) / first(r.design_capacity) END AS peak_utilisation,
       CASE WHEN first(r.design_capacity) IS NOT NULL
            THEN count(*) FILTER (WHERE p.surface + p.borehole > r.design_capacity) END AS months_over_capacity
FROM panel p JOIN plants r ON r.station = p.station
GROUP BY p.station, r.plant_id, p.year
