-- Records, clicks and distinct students per course presentation, activity type and week.
SELECT c.code_module, c.code_presentation, v.activity_type,
       CAST(floor(c.date_interaction / 7) AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(c.sum_click) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT c.id_student) AS BIGINT) AS n_students
FROM student_vle c LEFT JOIN vle v ON v.id_site = c.id_site
GROUP BY c.code_module, c.code_presentation, v.activity_type, CAST(floor(c.date_interaction / 7) AS INTEGER)
