-- Scaled feature matrix in long form: numeric features then indicators, by population std.
WITH t AS (@analytic_table@),
lv AS (
  SELECT 'gender' AS source_column, 1 AS o, gender AS level FROM t
  UNION SELECT 'region', 2, region FROM t
  UNION SELECT 'highest_education', 3, highest_education FROM t
  UNION SELECT 'disability', 4, disability FROM t
), r AS (
  SELECT source_column, o, level, row_number() OVER (PARTITION BY source_column ORDER BY level) AS k FROM lv
), voc AS (
  SELECT source_column, level, source_column || '_' || level AS feature,
         8 + row_number() OVER (ORDER BY o, level) AS position
  FROM r WHERE k > 1
), num AS (
  UNPIVOT (SELECT id_student, code_module, code_presentation,
                  coalesce(CAST(num_of_prev_attempts AS DOUBLE), 0) AS num_of_prev_attempts,
                  coalesce(CAST(studied_credits AS DOUBLE), 0) AS studied_credits,
                  coalesce(CAST(date_registration AS DOUBLE), 0) AS date_registration,
                  coalesce(CAST(imd_ord AS DOUBLE), 0) AS imd_ord,
                  coalesce(CAST(age_ord AS DOUBLE), 0) AS age_ord,
                  coalesce(CAST(vle_total_clics AS DOUBLE), 0) AS vle_total_clics,
                  coalesce(CAST(vle_interacciones AS DOUBLE), 0) AS vle_interacciones,
                  coalesce(CAST(vle_sitios AS DOUBLE), 0) AS vle_sitios FROM t)
  ON COLUMNS(* EXCLUDE (id_student, code_module, code_presentation)) INTO NAME feature VALUE x
), raw AS (
  SELECT id_student, code_module, code_presentation, feature,
         list_position(['num_of_prev_attempts', 'studied_credits', 'date_registration', 'imd_ord', 'age_ord',
                        'vle_total_clics', 'vle_interacciones', 'vle_sitios'], feature) AS position, x FROM num
  UNION ALL
  SELECT t.id_student, t.code_module, t.code_presentation, voc.feature, voc.position,
         CASE WHEN (CASE voc.source_column WHEN 'gender' THEN t.gender WHEN 'region' THEN t.region
                    WHEN 'highest_education' THEN t.highest_education ELSE t.disability END) = voc.level
              THEN 1.0 ELSE 0.0 END AS x
  FROM t, voc
), st AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS s FROM raw GROUP BY feature)
SELECT raw.id_student, raw.code_module, raw.code_presentation, raw.feature, CAST(raw.position AS INTEGER) AS position,
       CASE WHEN st.s = 0 OR st.s IS NULL THEN 0.0 ELSE (raw.x - st.m) / st.s END AS value
FROM raw JOIN st ON st.feature = raw.feature
