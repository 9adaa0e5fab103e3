-- Per enrolment: mean score, submissions and banked submissions of matched assessments.
SELECT sa.id_student, a.code_module, a.code_presentation,
       avg(CAST(sa.score AS DOUBLE)) AS score_medio,
       CAST(count(*) AS BIGINT) AS n_evaluaciones,
       CAST(sum(sa.is_banked) AS BIGINT) AS n_banked
FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
GROUP BY sa.id_student, a.code_module, a.code_presentation
