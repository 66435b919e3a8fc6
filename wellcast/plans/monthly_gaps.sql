-- reads: panel
WITH spans AS (SELECT station, min(date) AS lo, max(date) AS hi FROM panel GROUP BY station),
months AS (
    SELECT station, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM spans
)
SELECT m.station, m.date FROM months m
ANTI JOIN panel p ON p.station = m.station AND p.date = m.date
