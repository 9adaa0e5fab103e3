-- Count, mean, sample std, extremes and interpolated quartiles of the profiled columns.
WITH t AS (@analytic_table@)
SELECT 'num_of_prev_attempts' AS column_name, CAST(count(num_of_prev_attempts) AS BIGINT) AS count, avg(CAST(num_of_prev_attempts AS DOUBLE)) AS mean,
       CASE WHEN count(num_of_prev_attempts) >= 2 THEN stddev_samp(CAST(num_of_prev_attempts AS DOUBLE)) END AS std, CAST(min(num_of_prev_attempts) AS DOUBLE) AS min,
       quantile_cont(CAST(num_of_prev_attempts AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(num_of_prev_attempts AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(num_of_prev_attempts AS DOUBLE), 0.75) AS q75, CAST(max(num_of_prev_attempts) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'studied_credits' AS column_name, CAST(count(studied_credits) AS BIGINT) AS count, avg(CAST(studied_credits AS DOUBLE)) AS mean,
       CASE WHEN count(studied_credits) >= 2 THEN stddev_samp(CAST(studied_credits AS DOUBLE)) END AS std, CAST(min(studied_credits) AS DOUBLE) AS min,
       quantile_cont(CAST(studied_credits AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(studied_credits AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(studied_credits AS DOUBLE), 0.75) AS q75, CAST(max(studied_credits) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'date_registration' AS column_name, CAST(count(date_registration) AS BIGINT) AS count, avg(CAST(date_registration AS DOUBLE)) AS mean,
       CASE WHEN count(date_registration) >= 2 THEN stddev_samp(CAST(date_registration AS DOUBLE)) END AS std, CAST(min(date_registration) AS DOUBLE) AS min,
       quantile_cont(CAST(date_registration AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(date_registration AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(date_registration AS DOUBLE), 0.75) AS q75, CAST(max(date_registration) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'imd_ord' AS column_name, CAST(count(imd_ord) AS BIGINT) AS count, avg(CAST(imd_ord AS DOUBLE)) AS mean,
       CASE WHEN count(imd_ord) >= 2 THEN stddev_samp(CAST(imd_ord AS DOUBLE)) END AS std, CAST(min(imd_ord) AS DOUBLE) AS min,
       quantile_cont(CAST(imd_ord AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(imd_ord AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(imd_ord AS DOUBLE), 0.75) AS q75, CAST(max(imd_ord) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'age_ord' AS column_name, CAST(count(age_ord) AS BIGINT) AS count, avg(CAST(age_ord AS DOUBLE)) AS mean,
       CASE WHEN count(age_ord) >= 2 THEN stddev_samp(CAST(age_ord AS DOUBLE)) END AS std, CAST(min(age_ord) AS DOUBLE) AS min,
       quantile_cont(CAST(age_ord AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(age_ord AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(age_ord AS DOUBLE), 0.75) AS q75, CAST(max(age_ord) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'vle_total_clics' AS column_name, CAST(count(vle_total_clics) AS BIGINT) AS count, avg(CAST(vle_total_clics AS DOUBLE)) AS mean,
       CASE WHEN count(vle_total_clics) >= 2 THEN stddev_samp(CAST(vle_total_clics AS DOUBLE)) END AS std, CAST(min(vle_total_clics) AS DOUBLE) AS min,
       quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(vle_total_clics AS DOUBLE), 0.75) AS q75, CAST(max(vle_total_clics) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'vle_interacciones' AS column_name, CAST(count(vle_interacciones) AS BIGINT) AS count, avg(CAST(vle_interacciones AS DOUBLE)) AS mean,
       CASE WHEN count(vle_interacciones) >= 2 THEN stddev_samp(CAST(vle_interacciones AS DOUBLE)) END AS std, CAST(min(vle_interacciones) AS DOUBLE) AS min,
       quantile_cont(CAST(vle_interacciones AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(vle_interacciones AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(vle_interacciones AS DOUBLE), 0.75) AS q75, CAST(max(vle_interacciones) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'vle_sitios' AS column_name, CAST(count(vle_sitios) AS BIGINT) AS count, avg(CAST(vle_sitios AS DOUBLE)) AS mean,
       CASE WHEN count(vle_sitios) >= 2 THEN stddev_samp(CAST(vle_sitios AS DOUBLE)) END AS std, CAST(min(vle_sitios) AS DOUBLE) AS min,
       quantile_cont(CAST(vle_sitios AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(vle_sitios AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(vle_sitios AS DOUBLE), 0.75) AS q75, CAST(max(vle_sitios) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'target_bin' AS column_name, CAST(count(target_bin) AS BIGINT) AS count, avg(CAST(target_bin AS DOUBLE)) AS mean,
       CASE WHEN count(target_bin) >= 2 THEN stddev_samp(CAST(target_bin AS DOUBLE)) END AS std, CAST(min(target_bin) AS DOUBLE) AS min,
       quantile_cont(CAST(target_bin AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(target_bin AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(target_bin AS DOUBLE), 0.75) AS q75, CAST(max(target_bin) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'target_ord' AS column_name, CAST(count(target_ord) AS BIGINT) AS count, avg(CAST(target_ord AS DOUBLE)) AS mean,
       CASE WHEN count(target_ord) >= 2 THEN stddev_samp(CAST(target_ord AS DOUBLE)) END AS std, CAST(min(target_ord) AS DOUBLE) AS min,
       quantile_cont(CAST(target_ord AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(target_ord AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(target_ord AS DOUBLE), 0.75) AS q75, CAST(max(target_ord) AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'score_medio' AS column_name, CAST(count(score_medio) AS BIGINT) AS count, avg(CAST(score_medio AS DOUBLE)) AS mean,
       CASE WHEN count(score_medio) >= 2 THEN stddev_samp(CAST(score_medio AS DOUBLE)) END AS std, CAST(min(score_medio) AS DOUBLE) AS min,
       quantile_cont(CAST(score_medio AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(score_medio AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(score_medio AS DOUBLE), 0.75) AS q75, CAST(max(score_medio) AS DOUBLE) AS max FROM t
