-- Median registration day of labelled enrolments and the number of rows it fills.
WITH u AS (@unfilled_analytic_table@)
SELECT CAST(median(date_registration) AS DOUBLE) AS median_registration,
       CAST(count(*) FILTER (WHERE date_registration IS NULL) AS BIGINT) AS n_imputed,
       CAST(count(*) AS BIGINT) AS n_rows
FROM u
