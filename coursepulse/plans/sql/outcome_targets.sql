-- Binary and ordinal targets of enrolments whose stripped outcome is one of the four levels.
WITH s AS (SELECT id_student, code_module, code_presentation, regexp_replace(final_result, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS fr FROM student_info)
SELECT id_student, code_module, code_presentation, fr AS final_result,
       CASE WHEN fr IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS target_bin,
       CASE fr WHEN 'Withdrawn' THEN 0 WHEN 'Fail' THEN 1 WHEN 'Pass' THEN 2 WHEN 'Distinction' THEN 3 END AS target_ord
FROM s WHERE fr IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')
