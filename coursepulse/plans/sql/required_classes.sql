-- Required outcomes that never occur as an exact value.
SELECT r AS final_result FROM (VALUES ('Withdrawn'), ('Fail'), ('Pass'), ('Distinction')) v(r)
WHERE r NOT IN (SELECT final_result FROM student_info WHERE final_result IS NOT NULL)
