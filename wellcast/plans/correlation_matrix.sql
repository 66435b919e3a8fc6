-- reads: panel
-- Pairwise-complete Pearson correlation of every ordered pair of columns.
WITH v AS (
    SELECT CAST(surface AS DOUBLE) AS surface, CAST(borehole AS DOUBLE) AS borehole,
           CAST(month AS DOUBLE) AS month, CAST(year AS DOUBLE) AS year FROM panel
),
m AS (
    SELECT
        CASE WHEN regr_sxx(surface, surface) > 0 THEN 1.0 END AS surface__surface,
        CASE WHEN regr_sxx(borehole, surface) > 0 AND regr_syy(borehole, surface) > 0 THEN regr_sxy(borehole, surface) / sqrt(regr_sxx(borehole, surface) * regr_syy(borehole, surface)) END AS surface__borehole,
        CASE WHEN regr_sxx(month, surface) > 0 AND regr_syy(month, surface) > 0 THEN regr_sxy(month, surface) / sqrt(regr_sxx(month, surface) * regr_syy(month, surface)) END AS surface__month,
        CASE WHEN regr_sxx(year, surface) > 0 AND regr_syy(year, surface) > 0 THEN regr_sxy(year, surface) / sqrt(regr_sxx(year, surface) * regr_syy(year, surface)) END AS surface__year,
        CASE WHEN regr_sxx(borehole, borehole) > 0 THEN 1.0 END AS borehole__borehole,
        CASE WHEN regr_sxx(month, borehole) > 0 AND regr_syy(month, borehole) > 0 THEN regr_sxy(month, borehole) / sqrt(regr_sxx(month, borehole) * regr_syy(month, borehole)) END AS borehole__month,
        CASE WHEN regr_sxx(year, borehole) > 0 AND regr_syy(year, borehole) > 0 THEN regr_sxy(year, borehole) / sqrt(regr_sxx(year, borehole) * regr_syy(year, borehole)) END AS borehole__year,
        CASE WHEN regr_sxx(month, month) > 0 THEN 1.0 END AS month__month,
        CASE WHEN regr_sxx(year, month) > 0 AND regr_syy(year, month) > 0 THEN regr_sxy(year, month) / sqrt(regr_sxx(year, month) * regr_syy(year, month)) END AS month__year,
        CASE WHEN regr_sxx(year, year) > 0 THEN 1.0 END AS year__year
    FROM v
)
SELECT unnest([
        {'col_a': 'surface', 'col_b': 'surface', 'corr': surface__surface},
        {'col_a': 'surface', 'col_b': 'borehole', 'corr': surface__borehole},
        {'col_a': 'surface', 'col_b': 'month', 'corr': surface__month},
        {'col_a': 'surface', 'col_b': 'year', 'corr': surface__year},
        {'col_a': 'borehole', 'col_b': 'surface', 'corr': surface__borehole},
        {'col_a': 'borehole', 'col_b': 'borehole', 'corr': borehole__borehole},
        {'col_a': 'borehole', 'col_b': 'month', 'corr': borehole__month},
        {'col_a': 'borehole', 'col_b': 'year', 'corr': borehole__year},
        {'col_a': 'month', 'col_b': 'surface', 'corr': surface__month},
        {'col_a': 'month', 'col_b': 'borehole', 'corr': borehole__month},
        {'col_a': 'month', 'col_b': 'month', 'corr': month__month},
        {'col_a': 'month', 'col_b': 'year', 'corr': month__year},
        {'col_a': 'year', 'col_b': 'surface', 'corr': surface__year},
        {'col_a': 'year', 'col_b': 'borehole', 'corr': borehole__year},
        {'col_a': 'year', 'col_b': 'month', 'corr': month__year},
        {'col_a': 'year', 'col_b': 'year', 'corr': year__year}
    ], recursive := true)
FROM m
