-- Equal-width bins of the mean score by the automatic bin rule; empty bins kept, last bin closed.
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
g AS (SELECT v.x, l.lo, l.hi, l.b, (l.hi - l.lo) / l.b AS step,
             least(greatest(floor((v.x - l.lo) / ((l.hi - l.lo) / l.b)), 0), l.b - 1) AS guess FROM v, l),
d AS (SELECT x, lo, hi, b, step,
             CASE WHEN guess > 0 AND x < (CASE WHEN guess >= b THEN hi ELSE lo + guess * step END) THEN guess - 1 ELSE guess END AS dn
      FROM g),
k AS (SELECT CASE WHEN dn < b - 1 AND x >= (CASE WHEN dn + 1 >= b THEN hi ELSE lo + (dn + 1) * step END) THEN dn + 1 ELSE dn END AS bin
      FROM d),
c AS (SELECT bin, count(*) AS n FROM k GROUP BY bin),
grid AS (SELECT range AS bin, lo + range * ((hi - lo) / b) AS lower,
                CASE WHEN range = b - 1 THEN hi ELSE lo + (range + 1) * ((hi - lo) / b) END AS upper
         FROM l, range(l.b))
SELECT CAST(grid.bin AS INTEGER) AS bin, grid.lower, grid.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c ON c.bin = grid.bin
