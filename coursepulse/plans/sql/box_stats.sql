-- Quartiles, 1.5 IQR whiskers and outlier counts of total clicks per outcome.
WITH t AS (@analytic_table@)
, q AS (
  SELECT final_result, count(vle_total_clics) AS n, quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.5) AS median, quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.75) AS q3
  FROM t GROUP BY final_result
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
wk AS (
  SELECT f.final_result, min(CASE WHEN t.vle_total_clics >= f.lo THEN t.vle_total_clics END) AS wl,
         max(CASE WHEN t.vle_total_clics <= f.hi THEN t.vle_total_clics END) AS wh
  FROM f JOIN t ON t.final_result = f.final_result GROUP BY f.final_result
)
SELECT f.final_result,
       CAST(CASE f.final_result WHEN 'Withdrawn' THEN 0 WHEN 'Fail' THEN 1 WHEN 'Pass' THEN 2 WHEN 'Distinction' THEN 3 END AS INTEGER) AS position,
       CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, CAST(wk.wl AS DOUBLE) AS whisker_low, CAST(wk.wh AS DOUBLE) AS whisker_high,
       CAST((SELECT count(*) FROM t WHERE t.final_result = f.final_result AND (t.vle_total_clics < wk.wl OR t.vle_total_clics > wk.wh)) AS BIGINT) AS n_outliers
FROM f JOIN wk ON wk.final_result = f.final_result
