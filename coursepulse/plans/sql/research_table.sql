-- Research modelling rows: finished label, filled attributes, the student's click aggregates.
WITH c AS (
  SELECT guid_student_id, CAST(coalesce(sum(sum_clics), 0) AS BIGINT) AS vle_total_clics,
         CAST(count(sum_clics) AS BIGINT) AS vle_sesiones, CAST(count(DISTINCT guid_site_id) AS BIGINT) AS vle_sitios
  FROM vle_clickstream WHERE guid_student_id IS NOT NULL GROUP BY guid_student_id
)
SELECT d.guid_student_id,
       CASE WHEN lower(regexp_replace(d.status, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'finished' THEN 1 ELSE 0 END AS y,
       coalesce(CAST(d.weight AS DOUBLE), 0.0) AS weight,
       coalesce(CAST(d.num_of_prev_attempts AS DOUBLE), 0.0) AS num_of_prev_attempts,
       coalesce(c.vle_total_clics, 0) AS vle_total_clics, coalesce(c.vle_sesiones, 0) AS vle_sesiones,
       coalesce(c.vle_sitios, 0) AS vle_sitios,
       coalesce(CAST(d.assessment_type AS VARCHAR), 'None') AS assessment_type
FROM assess_detail d LEFT JOIN c ON c.guid_student_id = d.guid_student_id
