-- reads: panel
-- Every month of the two calendar years after each station's latest year.
SELECT station, CAST(last + 1 + k // 12 AS INTEGER) AS year, CAST(k % 12 AS INTEGER) AS month,
       make_date(CAST(last + 1 + k // 12 AS INTEGER), CAST(k % 12 + 1 AS INTEGER), 1) AS date
FROM (SELECT station, last, unnest(range(24)) AS k
      FROM (SELECT station, max(year) AS last FROM panel GROUP BY station))
