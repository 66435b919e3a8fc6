-- reads: seasonal_decompose
SELECT station, first_level, last_level,
       CASE WHEN last_level > first_level THEN 'Increasing' ELSE 'Decreasing' END AS direction
FROM (
    SELECT station,
           avg(trend) FILTER (WHERE t < 12) AS first_level,
           avg(trend) FILTER (WHERE t >= n - 12) AS last_level
    FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY date) - 1 AS t,
                 count(*) OVER (PARTITION BY station) AS n FROM seasonal_decompose)
    GROUP BY station
)
