-- Every enrolment with raw categories, case-based targets and aggregates; text compares
-- case-blind with trailing spaces ignored, as in the source database.
WITH reg AS (
  SELECT id_student, lower(regexp_replace(code_module, ' +$', '')) AS m, lower(regexp_replace(code_presentation, ' +$', '')) AS p, min(date_registration) AS date_registration
  FROM student_registration GROUP BY 1, 2, 3
), act AS (
  SELECT id_student, lower(regexp_replace(code_module, ' +$', '')) AS m, lower(regexp_replace(code_presentation, ' +$', '')) AS p,
         CAST(sum(sum_click) AS BIGINT) AS vle_total_clics, CAST(count(*) AS BIGINT) AS vle_interacciones,
         CAST(count(DISTINCT id_site) AS BIGINT) AS vle_sitios
  FROM student_vle GROUP BY 1, 2, 3
), sc AS (
  SELECT sa.id_student, lower(regexp_replace(a.code_module, ' +$', '')) AS m, lower(regexp_replace(a.code_presentation, ' +$', '')) AS p, avg(CAST(sa.score AS DOUBLE)) AS score_medio
  FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment GROUP BY 1, 2, 3
), s AS (
  SELECT *, lower(regexp_replace(code_module, ' +$', '')) AS m, lower(regexp_replace(code_presentation, ' +$', '')) AS p, lower(regexp_replace(final_result, ' +$', '')) AS fr FROM student_info
)
SELECT s.id_student, s.code_module, s.code_presentation, s.gender, s.region, s.highest_education, s.imd_band,
       s.age_band, s.num_of_prev_attempts, s.studied_credits, s.disability, s.final_result,
       CASE WHEN s.fr IN ('pass', 'distinction') THEN 1 ELSE 0 END AS target_bin,
       CASE s.fr WHEN 'withdrawn' THEN 0 WHEN 'fail' THEN 1 WHEN 'pass' THEN 2 WHEN 'distinction' THEN 3 END AS target_ord,
       reg.date_registration, act.vle_total_clics, act.vle_interacciones, act.vle_sitios, sc.score_medio
FROM s
LEFT JOIN reg ON reg.id_student = s.id_student AND reg.m = s.m AND reg.p = s.p
LEFT JOIN act ON act.id_student = s.id_student AND act.m = s.m AND act.p = s.p
LEFT JOIN sc ON sc.id_student = s.id_student AND sc.m = s.m AND sc.p = s.p
