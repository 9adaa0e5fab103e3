-- Gaussian kernel density of the mean score on 200 even points, scaled by n and the histogram bin width.
WITH t AS (@analytic_table@)
,v AS (SELECT CAST(score_medio AS DOUBLE) AS x FROM t WHERE score_medio IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT n, mn, mx, mx - mn AS r,
             least((mx - mn) / (log2(n) + 1.0), greatest(2.0 * (q3 - q1) * pow(n, -1.0 / 3.0), (mx - mn) / sqrt(n) / 2.0)) AS h
      FROM s WHERE n > 0),
l AS (SELECT n,
             CASE WHEN r = 0 THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN r = 0 THEN mx + 0.5 ELSE mx END AS hi,
             CASE WHEN r = 0 THEN 1 ELSE greatest(1, CAST(ceil(r / h) AS BIGINT)) END AS b
      FROM w),
st AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, stddev_samp(x) AS sd FROM v),
p AS (SELECT st.n, st.mn, st.mx, st.sd, st.sd * pow(st.n, -0.2) AS bw, (l.hi - l.lo) / l.b AS width FROM st, l WHERE st.n >= 2 AND st.mn < st.mx),
grid AS (SELECT range AS point, mn + range * (mx - mn) / 199.0 AS x FROM p, range(200))
SELECT CAST(grid.point AS INTEGER) AS point, grid.x,
       sum(exp(-pow(grid.x - v.x, 2) / (2 * p.bw * p.bw))) / (p.n * p.bw * sqrt(2 * pi())) AS density,
       sum(exp(-pow(grid.x - v.x, 2) / (2 * p.bw * p.bw))) / (p.n * p.bw * sqrt(2 * pi())) * p.n * p.width AS count
FROM grid, v, p GROUP BY grid.point, grid.x, p.n, p.bw, p.width
