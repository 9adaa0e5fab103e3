-- First and last active day, active days and the silent gap before unregistration, per enrolment.
WITH a AS (
  SELECT id_student, code_module, code_presentation, min(date_interaction) AS f, max(date_interaction) AS l,
         count(DISTINCT date_interaction) AS d
  FROM student_vle GROUP BY id_student, code_module, code_presentation
), r AS (
  SELECT id_student, code_module, code_presentation, min(date_unregistration) AS u
  FROM student_registration GROUP BY id_student, code_module, code_presentation
)
SELECT s.id_student, s.code_module, s.code_presentation,
       regexp_replace(s.final_result, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS final_result,
       a.f AS first_active_day, a.l AS last_active_day, CAST(coalesce(a.d, 0) AS BIGINT) AS active_days,
       r.u AS date_unregistration, CAST(r.u - a.l AS INTEGER) AS days_silent_before_unregistration
FROM student_info s
LEFT JOIN a ON a.id_student = s.id_student AND a.code_module = s.code_module AND a.code_presentation = s.code_presentation
LEFT JOIN r ON r.id_student = s.id_student AND r.code_module = s.code_module AND r.code_presentation = s.code_presentation
