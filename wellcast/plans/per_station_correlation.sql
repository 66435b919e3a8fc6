-- reads: panel
SELECT station,
       count(*) FILTER (WHERE surface IS NOT NULL AND borehole IS NOT NULL) AS n_pairs,
       CASE WHEN regr_sxx(borehole, surface) > 0 AND regr_syy(borehole, surface) > 0
            THEN regr_sxy(borehole, surface) / sqrt(regr_sxx(borehole, surface) * regr_syy(borehole, surface))
       END AS corr
FROM panel GROUP BY station
