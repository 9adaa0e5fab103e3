-- Child rows whose reference finds no parent, per check.
SELECT check_name, n_checked, n_orphans, CASE WHEN n_checked = 0 THEN NULL ELSE CAST(n_orphans AS DOUBLE) / n_checked END AS orphan_share FROM (
SELECT 'submission_assessment' AS check_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM assessments p WHERE p.id_assessment = c.id_assessment)) AS BIGINT) AS n_orphans
FROM student_assessment c
UNION ALL
SELECT 'click_site' AS check_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vle p WHERE p.id_site = c.id_site)) AS BIGINT) AS n_orphans
FROM student_vle c
UNION ALL
SELECT 'click_enrolment' AS check_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM student_info p WHERE p.id_student = c.id_student AND p.code_module = c.code_module AND p.code_presentation = c.code_presentation)) AS BIGINT) AS n_orphans
FROM student_vle c
UNION ALL
SELECT 'registration_enrolment' AS check_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM student_info p WHERE p.id_student = c.id_student AND p.code_module = c.code_module AND p.code_presentation = c.code_presentation)) AS BIGINT) AS n_orphans
FROM student_registration c
UNION ALL
SELECT 'enrolment_course' AS check_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM courses p WHERE p.code_module = c.code_module AND p.code_presentation = c.code_presentation)) AS BIGINT) AS n_orphans
FROM student_info c
)
