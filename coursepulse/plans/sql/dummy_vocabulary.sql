-- Kept indicator levels of the four categorical features: sorted, first dropped, matrix positions from 9.
WITH t AS (@analytic_table@),
lv AS (
  SELECT 'gender' AS source_column, 1 AS o, gender AS level FROM t
  UNION SELECT 'region', 2, region FROM t
  UNION SELECT 'highest_education', 3, highest_education FROM t
  UNION SELECT 'disability', 4, disability FROM t
), r AS (
  SELECT source_column, o, level, row_number() OVER (PARTITION BY source_column ORDER BY level) AS k FROM lv
)
SELECT source_column, level, source_column || '_' || level AS feature,
       CAST(8 + row_number() OVER (ORDER BY o, level) AS INTEGER) AS position
FROM r WHERE k > 1
