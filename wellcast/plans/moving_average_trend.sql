-- reads: panel
WITH ok AS (
    SELECT station FROM panel GROUP BY station HAVING count(*) >= 24 AND count(surface) = count(*)
),
r AS (
    SELECT p.station, p.date, p.surface AS y FROM panel p SEMI JOIN ok ON p.station = ok.station
)
SELECT station, date,
       (sum(y) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
        + (lag(y, 6) OVER (PARTITION BY station ORDER BY date)
           + lead(y, 6) OVER (PARTITION BY station ORDER BY date)) / 2) / 12 AS trend
FROM r
