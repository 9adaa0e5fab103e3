-- Frequency of each cleaned outcome among labelled enrolments.
WITH t AS (@analytic_table@)
SELECT CAST(final_result AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM t WHERE final_result IS NOT NULL GROUP BY 1
