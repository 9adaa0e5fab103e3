-- Exact repeated rows per source table.
SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS n_repeated, max_copies FROM (
SELECT 'courses' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM courses GROUP BY ALL)
UNION ALL
SELECT 'assessments' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM assessments GROUP BY ALL)
UNION ALL
SELECT 'student_info' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM student_info GROUP BY ALL)
UNION ALL
SELECT 'student_registration' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM student_registration GROUP BY ALL)
UNION ALL
SELECT 'student_assessment' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM student_assessment GROUP BY ALL)
UNION ALL
SELECT 'vle' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM vle GROUP BY ALL)
UNION ALL
SELECT 'student_vle' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM student_vle GROUP BY ALL)
UNION ALL
SELECT 'assess_detail' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM assess_detail GROUP BY ALL)
UNION ALL
SELECT 'vle_clickstream' AS table_name, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(max(copies) AS BIGINT) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM vle_clickstream GROUP BY ALL)
)
