-- Name, 1-based position and Spark type name of every column of every source table.
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'TINYINT' THEN 'tinyint' WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('courses', 'assessments', 'student_info', 'student_registration', 'student_assessment', 'vle', 'student_vle', 'assess_detail', 'vle_clickstream')
