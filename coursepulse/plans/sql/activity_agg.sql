-- Per enrolment: total clicks, click records and distinct sites, over the whole click log.
SELECT id_student, code_module, code_presentation,
       CAST(sum(sum_click) AS BIGINT) AS vle_total_clics,
       CAST(count(*) AS BIGINT) AS vle_interacciones,
       CAST(count(DISTINCT id_site) AS BIGINT) AS vle_sitios
FROM student_vle GROUP BY id_student, code_module, code_presentation
