-- reads: panel
WITH ok AS (
    SELECT station FROM panel GROUP BY station HAVING count(*) >= 24 AND count(surface) = count(*)
),
r AS (
    SELECT p.station, p.date, p.surface AS observed,
           row_number() OVER (PARTITION BY p.station ORDER BY p.date) - 1 AS t
    FROM panel p SEMI JOIN ok ON p.station = ok.station
),
tr AS (
    SELECT *, t % 12 AS phase,
           (sum(observed) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + (lag(observed, 6) OVER (PARTITION BY station ORDER BY date)
               + lead(observed, 6) OVER (PARTITION BY station ORDER BY date)) / 2) / 12 AS trend
    FROM r
),
a AS (
    SELECT station, phase, avg(observed - trend) AS a FROM tr WHERE trend IS NOT NULL GROUP BY station, phase
),
idx AS (SELECT station, phase, a - avg(a) OVER (PARTITION BY station) AS seasonal FROM a)
SELECT tr.station, tr.date, tr.observed, tr.trend, idx.seasonal,
       tr.observed - tr.trend - idx.seasonal AS resid
FROM tr JOIN idx USING (station, phase)
