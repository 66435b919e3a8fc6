-- reads: plant_panel
WITH owned AS (
  SELECT p.*, utility_code, region FROM plant_panel p LEFT JOIN plants USING (plant_id) LEFT JOIN utilities USING (utility_code)
), levels AS (
  SELECT 'country' AS level, NULL AS region, NULL AS utility_code, date, reported, surface, borehole FROM owned
  UNION ALL SELECT 'region', region, NULL, date, reported, surface, borehole FROM owned
  UNION ALL SELECT 'utility', region, utility_code, date, reported, surface, borehole FROM owned
)
SELECT level, region, utility_code, date, count(*) AS plants, count(*) FILTER (reported) AS reported, sum(surface) AS surface, sum(borehole) AS borehole
FROM levels GROUP BY level, region, utility_code, date
