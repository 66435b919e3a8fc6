-- reads: panel
SELECT station, date,
       CAST(row_number() OVER (PARTITION BY station ORDER BY date) - 1 AS INTEGER) AS t,
       CAST(count(*) OVER (PARTITION BY station) AS INTEGER) AS n
FROM panel
