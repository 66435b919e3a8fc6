-- reads: seasonal_decompose
SELECT station,
       strftime(arg_max(date, (seasonal, -epoch(date))), '%B') AS peak_month,
       strftime(arg_min(date, (seasonal, epoch(date))), '%B') AS trough_month,
       max(seasonal) - min(seasonal) AS amplitude
FROM seasonal_decompose GROUP BY station
