-- reads: panel
-- Pearson correlation of average ranks, over the rows that have both values.
WITH long AS (
    SELECT row_number() OVER () AS row_id, unnest([
        {'col': 'surface', 'v': CAST(surface AS DOUBLE)}, {'col': 'borehole', 'v': CAST(borehole AS DOUBLE)},
        {'col': 'month', 'v': CAST(month AS DOUBLE)}, {'col': 'year', 'v': CAST(year AS DOUBLE)}], recursive := true)
    FROM panel
),
names AS (SELECT unnest(['surface', 'borehole', 'month', 'year']) AS col),
pairs AS (
    SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b USING (row_id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
ranked AS (
    SELECT col_a, col_b,
        rank() OVER (PARTITION BY col_a, col_b ORDER BY x) + (count(*) OVER (PARTITION BY col_a, col_b, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY col_a, col_b ORDER BY y) + (count(*) OVER (PARTITION BY col_a, col_b, y) - 1) / 2.0 AS ry
    FROM pairs
),
scored AS (
    SELECT col_a, col_b, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS corr
    FROM ranked GROUP BY ALL
)
SELECT a.col AS col_a, b.col AS col_b, s.corr
FROM names a CROSS JOIN names b LEFT JOIN scored s ON s.col_a = a.col AND s.col_b = b.col
