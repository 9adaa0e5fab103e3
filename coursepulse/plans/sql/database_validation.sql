-- Run gate: per required table a problem flag, plus the outcome classes; problems counted.
WITH req(t, c) AS (VALUES
  ('courses', 'code_module'),
  ('courses', 'code_presentation'),
  ('courses', 'module_presentation_length'),
  ('assessments', 'id_assessment'),
  ('assessments', 'code_module'),
  ('assessments', 'code_presentation'),
  ('assessments', 'assessment_type'),
  ('assessments', 'date_due'),
  ('assessments', 'weight'),
  ('student_info', 'id_student'),
  ('student_info', 'code_module'),
  ('student_info', 'code_presentation'),
  ('student_info', 'gender'),
  ('student_info', 'region'),
  ('student_info', 'highest_education'),
  ('student_info', 'imd_band'),
  ('student_info', 'age_band'),
  ('student_info', 'num_of_prev_attempts'),
  ('student_info', 'studied_credits'),
  ('student_info', 'disability'),
  ('student_info', 'final_result'),
  ('student_registration', 'id_student'),
  ('student_registration', 'code_module'),
  ('student_registration', 'code_presentation'),
  ('student_registration', 'date_registration'),
  ('student_registration', 'date_unregistration'),
  ('student_assessment', 'id_assessment'),
  ('student_assessment', 'id_student'),
  ('student_assessment', 'date_submitted'),
  ('student_assessment', 'is_banked'),
  ('student_assessment', 'score'),
  ('vle', 'id_site'),
  ('vle', 'code_module'),
  ('vle', 'code_presentation'),
  ('vle', 'activity_type'),
  ('vle', 'week_from'),
  ('vle', 'week_to'),
  ('student_vle', 'id_student'),
  ('student_vle', 'id_site'),
  ('student_vle', 'code_module'),
  ('student_vle', 'code_presentation'),
  ('student_vle', 'date_interaction'),
  ('student_vle', 'sum_click')
), cnt AS (
  SELECT 'courses' AS t, CAST(count(*) AS BIGINT) AS n FROM courses
  UNION ALL SELECT 'assessments' AS t, CAST(count(*) AS BIGINT) AS n FROM assessments
  UNION ALL SELECT 'student_info' AS t, CAST(count(*) AS BIGINT) AS n FROM student_info
  UNION ALL SELECT 'student_registration' AS t, CAST(count(*) AS BIGINT) AS n FROM student_registration
  UNION ALL SELECT 'student_assessment' AS t, CAST(count(*) AS BIGINT) AS n FROM student_assessment
  UNION ALL SELECT 'vle' AS t, CAST(count(*) AS BIGINT) AS n FROM vle
  UNION ALL SELECT 'student_vle' AS t, CAST(count(*) AS BIGINT) AS n FROM student_vle
), miss AS (
  SELECT req.t, list_sort(list(req.c) FILTER (WHERE ic.column_name IS NULL)) AS missing
  FROM req LEFT JOIN information_schema.columns ic ON ic.table_name = req.t AND ic.column_name = req.c
  GROUP BY req.t
), rows_ AS (
  SELECT miss.t AS subject, cnt.n AS n_rows, coalesce(miss.missing, []::VARCHAR[]) AS missing,
         NOT (cnt.n > 0 AND len(coalesce(miss.missing, []::VARCHAR[])) = 0) AS problem
  FROM miss JOIN cnt ON cnt.t = miss.t
  UNION ALL
  SELECT 'final_result', (SELECT CAST(count(DISTINCT final_result) AS BIGINT) FROM student_info),
         list_sort(list(r) FILTER (WHERE r NOT IN (SELECT final_result FROM student_info WHERE final_result IS NOT NULL))),
         coalesce(len(list(r) FILTER (WHERE r NOT IN (SELECT final_result FROM student_info WHERE final_result IS NOT NULL))), 0) > 0
  FROM (VALUES ('Withdrawn'), ('Fail'), ('Pass'), ('Distinction')) v(r)
)
SELECT subject, n_rows, coalesce(missing, []::VARCHAR[]) AS missing, problem,
       CAST(sum(CAST(problem AS INTEGER)) OVER () AS INTEGER) AS n_problems
FROM rows_
