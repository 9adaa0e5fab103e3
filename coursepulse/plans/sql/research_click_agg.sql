-- Per research student: total clicks (0 when all missing), non-empty records, distinct sites.
SELECT guid_student_id,
       CAST(coalesce(sum(sum_clics), 0) AS BIGINT) AS vle_total_clics,
       CAST(count(sum_clics) AS BIGINT) AS vle_sesiones,
       CAST(count(DISTINCT guid_site_id) AS BIGINT) AS vle_sitios
FROM vle_clickstream WHERE guid_student_id IS NOT NULL GROUP BY guid_student_id
