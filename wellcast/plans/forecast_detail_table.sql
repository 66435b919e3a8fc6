-- reads: fixed_model_forecast
SELECT station, year,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month + 1] AS month_name,
       predicted_surface
FROM fixed_model_forecast WHERE year IN (2025, 2026)
