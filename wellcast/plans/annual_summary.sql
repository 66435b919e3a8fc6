-- reads: panel
-- Yearly statistics per station, rounded half to even to two places; means from exact decimal sums.
SELECT station, year,
       round_even(CAST(sum(CAST(surface AS DECIMAL(38,6))) AS DOUBLE) / count(surface) * 100, 0) / 100 AS surface_mean,
       round_even(max(surface) * 100, 0) / 100 AS surface_max,
       round_even(min(surface) * 100, 0) / 100 AS surface_min,
       round_even(stddev_samp(surface) * 100, 0) / 100 AS surface_std,
       round_even(CAST(sum(CAST(borehole AS DECIMAL(38,6))) AS DOUBLE) / count(borehole) * 100, 0) / 100 AS borehole_mean,
       round_even(max(borehole) * 100, 0) / 100 AS borehole_max,
       round_even(min(borehole) * 100, 0) / 100 AS borehole_min,
       round_even(stddev_samp(borehole) * 100, 0) / 100 AS borehole_std
FROM panel
GROUP BY station, year
