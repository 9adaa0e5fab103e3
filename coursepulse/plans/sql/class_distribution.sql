-- Raw outcome counts, largest first; ties by value in code-point order, null last.
SELECT final_result, n, CAST(row_number() OVER (ORDER BY n DESC, final_result ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT final_result, CAST(count(*) AS BIGINT) AS n FROM student_info GROUP BY final_result)
