-- Key values held by more than one row or with a null part, per table with a declared key.
SELECT 'courses' AS table_name, coalesce(CAST(code_module AS VARCHAR), 'NULL') || '|' || coalesce(CAST(code_presentation AS VARCHAR), 'NULL') AS key_text, CAST(count(*) AS BIGINT) AS n FROM courses GROUP BY code_module, code_presentation HAVING count(*) > 1 OR code_module IS NULL OR code_presentation IS NULL
UNION ALL
SELECT 'assessments' AS table_name, coalesce(CAST(id_assessment AS VARCHAR), 'NULL') AS key_text, CAST(count(*) AS BIGINT) AS n FROM assessments GROUP BY id_assessment HAVING count(*) > 1 OR id_assessment IS NULL
UNION ALL
SELECT 'student_info' AS table_name, coalesce(CAST(id_student AS VARCHAR), 'NULL') || '|' || coalesce(CAST(code_module AS VARCHAR), 'NULL') || '|' || coalesce(CAST(code_presentation AS VARCHAR), 'NULL') AS key_text, CAST(count(*) AS BIGINT) AS n FROM student_info GROUP BY id_student, code_module, code_presentation HAVING count(*) > 1 OR id_student IS NULL OR code_module IS NULL OR code_presentation IS NULL
UNION ALL
SELECT 'student_registration' AS table_name, coalesce(CAST(id_student AS VARCHAR), 'NULL') || '|' || coalesce(CAST(code_module AS VARCHAR), 'NULL') || '|' || coalesce(CAST(code_presentation AS VARCHAR), 'NULL') AS key_text, CAST(count(*) AS BIGINT) AS n FROM student_registration GROUP BY id_student, code_module, code_presentation HAVING count(*) > 1 OR id_student IS NULL OR code_module IS NULL OR code_presentation IS NULL
UNION ALL
SELECT 'vle' AS table_name, coalesce(CAST(id_site AS VARCHAR), 'NULL') AS key_text, CAST(count(*) AS BIGINT) AS n FROM vle GROUP BY id_site HAVING count(*) > 1 OR id_site IS NULL
