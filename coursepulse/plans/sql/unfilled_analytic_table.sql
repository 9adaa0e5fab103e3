-- Labelled enrolments joined to registration, click and score aggregates, before filling.
WITH si AS (
  SELECT *, regexp_replace(final_result, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS fr FROM student_info
), spine AS (
  SELECT id_student, code_module, code_presentation,
         coalesce(regexp_replace(gender, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'None') AS gender,
         coalesce(regexp_replace(region, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'None') AS region,
         coalesce(regexp_replace(highest_education, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'None') AS highest_education,
         imd_band, age_band, num_of_prev_attempts, studied_credits,
         coalesce(regexp_replace(disability, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'None') AS disability,
         fr AS final_result,
         CASE WHEN fr IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS target_bin,
         CASE fr WHEN 'Withdrawn' THEN 0 WHEN 'Fail' THEN 1 WHEN 'Pass' THEN 2 WHEN 'Distinction' THEN 3 END AS target_ord,
         CAST(coalesce(list_position(['0-10%', '10-20%', '20-30%', '30-40%', '40-50%', '50-60%', '60-70%', '70-80%', '80-90%', '90-100%'], regexp_replace(imd_band, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 0) - 1 AS INTEGER) AS imd_ord,
         CAST(coalesce(list_position(['0-35', '35-55', '55<='], regexp_replace(age_band, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 0) - 1 AS INTEGER) AS age_ord
  FROM si WHERE fr IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')
), reg AS (
  SELECT DISTINCT id_student, code_module, code_presentation, date_registration, date_unregistration
  FROM student_registration
), act AS (
  SELECT id_student, code_module, code_presentation,
         CAST(sum(sum_click) AS BIGINT) AS vle_total_clics,
         CAST(count(*) AS BIGINT) AS vle_interacciones,
         CAST(count(DISTINCT id_site) AS BIGINT) AS vle_sitios
  FROM student_vle GROUP BY id_student, code_module, code_presentation
), sc AS (
  SELECT sa.id_student, a.code_module, a.code_presentation,
         avg(CAST(sa.score AS DOUBLE)) AS score_medio,
         CAST(count(*) AS BIGINT) AS n_evaluaciones,
         CAST(sum(sa.is_banked) AS BIGINT) AS n_banked
  FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
  GROUP BY sa.id_student, a.code_module, a.code_presentation
)
SELECT s.id_student, s.code_module, s.code_presentation, s.gender, s.region, s.highest_education,
       s.imd_band, s.age_band, s.num_of_prev_attempts, s.studied_credits, s.disability, s.final_result,
       r.date_registration, r.date_unregistration,
       act.vle_total_clics, act.vle_interacciones, act.vle_sitios,
       sc.score_medio, sc.n_evaluaciones, sc.n_banked,
       s.target_bin, s.target_ord, s.imd_ord, s.age_ord
FROM spine s
LEFT JOIN reg r ON r.id_student = s.id_student AND r.code_module = s.code_module AND r.code_presentation = s.code_presentation
LEFT JOIN act ON act.id_student = s.id_student AND act.code_module = s.code_module AND act.code_presentation = s.code_presentation
LEFT JOIN sc ON sc.id_student = s.id_student AND sc.code_module = s.code_module AND sc.code_presentation = s.code_presentation
