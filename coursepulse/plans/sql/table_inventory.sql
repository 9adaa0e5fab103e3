-- Row and column count of every source table.
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'courses') AS INTEGER) AS n_columns FROM courses
UNION ALL
SELECT 'assessments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'assessments') AS INTEGER) AS n_columns FROM assessments
UNION ALL
SELECT 'student_info' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'student_info') AS INTEGER) AS n_columns FROM student_info
UNION ALL
SELECT 'student_registration' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'student_registration') AS INTEGER) AS n_columns FROM student_registration
UNION ALL
SELECT 'student_assessment' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'student_assessment') AS INTEGER) AS n_columns FROM student_assessment
UNION ALL
SELECT 'vle' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'vle') AS INTEGER) AS n_columns FROM vle
UNION ALL
SELECT 'student_vle' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'student_vle') AS INTEGER) AS n_columns FROM student_vle
UNION ALL
SELECT 'assess_detail' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'assess_detail') AS INTEGER) AS n_columns FROM assess_detail
UNION ALL
SELECT 'vle_clickstream' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'vle_clickstream') AS INTEGER) AS n_columns FROM vle_clickstream
