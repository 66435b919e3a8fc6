-- reads: panel, fixed_model_forecast
SELECT station, date, surface AS value, 'actual' AS kind FROM panel
UNION ALL
SELECT station, date, predicted_surface, 'forecast' FROM fixed_model_forecast
