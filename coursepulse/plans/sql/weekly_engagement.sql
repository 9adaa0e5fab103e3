-- Per enrolment and active week: clicks, records, active days, and running totals to that week.
WITH w AS (
  SELECT id_student, code_module, code_presentation, CAST(floor(date_interaction / 7) AS INTEGER) AS week,
         CAST(sum(sum_click) AS BIGINT) AS week_clicks, CAST(count(*) AS BIGINT) AS week_records,
         CAST(count(DISTINCT date_interaction) AS BIGINT) AS week_active_days
  FROM student_vle GROUP BY ALL
)
SELECT id_student, code_module, code_presentation, week, week_clicks, week_records, week_active_days,
       CAST(sum(week_clicks) OVER (PARTITION BY id_student, code_module, code_presentation ORDER BY week
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS clicks_to_date,
       CAST(sum(week_active_days) OVER (PARTITION BY id_student, code_module, code_presentation ORDER BY week
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS active_days_to_date
FROM w
