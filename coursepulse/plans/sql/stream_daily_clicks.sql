-- Records, clicks and distinct students per course presentation and day offset.
SELECT code_module, code_presentation, date_interaction,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(sum_click) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT id_student) AS BIGINT) AS n_students
FROM student_vle GROUP BY code_module, code_presentation, date_interaction
