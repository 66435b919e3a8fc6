SELECT name_key, list_sort(list(station)) AS variants, sum(n) AS n_rows
FROM (
    SELECT station, lower(trim(station, E' \t\r\n\x0B\x0C')) AS name_key, count(*) AS n
    FROM readings WHERE station IS NOT NULL GROUP BY station
)
GROUP BY name_key HAVING count(*) >= 2
