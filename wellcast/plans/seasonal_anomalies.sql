-- reads: seasonal_decompose
-- Residuals more than 3.5 robust standard deviations (1.4826 x MAD) from the station's median residual;
-- a spread below 1e-9 of the series' largest absolute value counts as no variation.
WITH r AS (SELECT * FROM seasonal_decompose WHERE resid IS NOT NULL),
c AS (SELECT station, quantile_cont(resid, 0.5) AS med FROM r GROUP BY station),
d AS (SELECT r.*, abs(r.resid - c.med) AS dev FROM r JOIN c USING (station)),
s AS (SELECT station, quantile_cont(dev, 0.5) * 1.4826 AS spread, max(abs(observed)) AS scale
      FROM d GROUP BY station)
SELECT d.station, d.date, d.observed, d.trend, d.seasonal, d.resid, d.dev / s.spread AS score
FROM d JOIN s USING (station)
WHERE s.spread > 1e-9 * s.scale AND d.dev / s.spread > 3.5
