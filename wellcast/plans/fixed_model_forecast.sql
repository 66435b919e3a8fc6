-- reads: panel
WITH RECURSIVE seed AS (
    SELECT station, year AS last, surface AS lag1, surface_lag_1 AS lag2
    FROM panel
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC) = 1
        AND count(*) OVER (PARTITION BY station) >= 2
),
steps(station, last, k, pred, lag1) AS (
    SELECT station, last, 0, 2 * lag1 - lag2, lag1 FROM seed
    UNION ALL
    SELECT station, last, k + 1, 2 * pred - lag1, pred FROM steps WHERE k < 23
)
SELECT station, CAST(last + 1 + k // 12 AS INTEGER) AS year, CAST(k % 12 AS INTEGER) AS month,
       make_date(CAST(last + 1 + k // 12 AS INTEGER), CAST(k % 12 + 1 AS INTEGER), 1) AS date,
       pred AS predicted_surface
FROM steps
