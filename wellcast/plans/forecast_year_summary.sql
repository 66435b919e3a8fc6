-- reads: fixed_model_forecast
WITH stats AS (
    SELECT station, year, count(*) AS n_months, avg(predicted_surface) AS mean_value,
           max(predicted_surface) AS max_value, min(predicted_surface) AS min_value,
           arg_max(month, CASE WHEN predicted_surface IS NOT NULL THEN (predicted_surface, -month) END) AS peak,
           arg_min(month, CASE WHEN predicted_surface IS NOT NULL THEN (predicted_surface, month) END) AS low
    FROM fixed_model_forecast WHERE year IN (2025, 2026) GROUP BY station, year
),
grid AS (SELECT station, unnest([2025, 2026]) AS year FROM (SELECT DISTINCT station FROM fixed_model_forecast))
SELECT g.station, CAST(g.year AS INTEGER) AS year, coalesce(s.n_months, 0) AS n_months,
       s.mean_value, s.max_value, s.min_value,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.peak + 1] AS peak_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.low + 1] AS low_month
FROM grid g LEFT JOIN stats s USING (station, year)
