-- Bias-corrected skewness and excess kurtosis of the profiled columns; constant gives 0.
WITH t AS (@analytic_table@)
SELECT 'num_of_prev_attempts' AS column_name,
       CASE WHEN count(num_of_prev_attempts) < 3 THEN NULL WHEN min(num_of_prev_attempts) = max(num_of_prev_attempts) THEN 0.0 ELSE skewness(CAST(num_of_prev_attempts AS DOUBLE)) END AS skew,
       CASE WHEN count(num_of_prev_attempts) < 4 THEN NULL WHEN min(num_of_prev_attempts) = max(num_of_prev_attempts) THEN 0.0 ELSE kurtosis(CAST(num_of_prev_attempts AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'studied_credits' AS column_name,
       CASE WHEN count(studied_credits) < 3 THEN NULL WHEN min(studied_credits) = max(studied_credits) THEN 0.0 ELSE skewness(CAST(studied_credits AS DOUBLE)) END AS skew,
       CASE WHEN count(studied_credits) < 4 THEN NULL WHEN min(studied_credits) = max(studied_credits) THEN 0.0 ELSE kurtosis(CAST(studied_credits AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'date_registration' AS column_name,
       CASE WHEN count(date_registration) < 3 THEN NULL WHEN min(date_registration) = max(date_registration) THEN 0.0 ELSE skewness(CAST(date_registration AS DOUBLE)) END AS skew,
       CASE WHEN count(date_registration) < 4 THEN NULL WHEN min(date_registration) = max(date_registration) THEN 0.0 ELSE kurtosis(CAST(date_registration AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'imd_ord' AS column_name,
       CASE WHEN count(imd_ord) < 3 THEN NULL WHEN min(imd_ord) = max(imd_ord) THEN 0.0 ELSE skewness(CAST(imd_ord AS DOUBLE)) END AS skew,
       CASE WHEN count(imd_ord) < 4 THEN NULL WHEN min(imd_ord) = max(imd_ord) THEN 0.0 ELSE kurtosis(CAST(imd_ord AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'age_ord' AS column_name,
       CASE WHEN count(age_ord) < 3 THEN NULL WHEN min(age_ord) = max(age_ord) THEN 0.0 ELSE skewness(CAST(age_ord AS DOUBLE)) END AS skew,
       CASE WHEN count(age_ord) < 4 THEN NULL WHEN min(age_ord) = max(age_ord) THEN 0.0 ELSE kurtosis(CAST(age_ord AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'vle_total_clics' AS column_name,
       CASE WHEN count(vle_total_clics) < 3 THEN NULL WHEN min(vle_total_clics) = max(vle_total_clics) THEN 0.0 ELSE skewness(CAST(vle_total_clics AS DOUBLE)) END AS skew,
       CASE WHEN count(vle_total_clics) < 4 THEN NULL WHEN min(vle_total_clics) = max(vle_total_clics) THEN 0.0 ELSE kurtosis(CAST(vle_total_clics AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'vle_interacciones' AS column_name,
       CASE WHEN count(vle_interacciones) < 3 THEN NULL WHEN min(vle_interacciones) = max(vle_interacciones) THEN 0.0 ELSE skewness(CAST(vle_interacciones AS DOUBLE)) END AS skew,
       CASE WHEN count(vle_interacciones) < 4 THEN NULL WHEN min(vle_interacciones) = max(vle_interacciones) THEN 0.0 ELSE kurtosis(CAST(vle_interacciones AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'vle_sitios' AS column_name,
       CASE WHEN count(vle_sitios) < 3 THEN NULL WHEN min(vle_sitios) = max(vle_sitios) THEN 0.0 ELSE skewness(CAST(vle_sitios AS DOUBLE)) END AS skew,
       CASE WHEN count(vle_sitios) < 4 THEN NULL WHEN min(vle_sitios) = max(vle_sitios) THEN 0.0 ELSE kurtosis(CAST(vle_sitios AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'target_bin' AS column_name,
       CASE WHEN count(target_bin) < 3 THEN NULL WHEN min(target_bin) = max(target_bin) THEN 0.0 ELSE skewness(CAST(target_bin AS DOUBLE)) END AS skew,
       CASE WHEN count(target_bin) < 4 THEN NULL WHEN min(target_bin) = max(target_bin) THEN 0.0 ELSE kurtosis(CAST(target_bin AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'target_ord' AS column_name,
       CASE WHEN count(target_ord) < 3 THEN NULL WHEN min(target_ord) = max(target_ord) THEN 0.0 ELSE skewness(CAST(target_ord AS DOUBLE)) END AS skew,
       CASE WHEN count(target_ord) < 4 THEN NULL WHEN min(target_ord) = max(target_ord) THEN 0.0 ELSE kurtosis(CAST(target_ord AS DOUBLE)) END AS kurtosis FROM t
UNION ALL
SELECT 'score_medio' AS column_name,
       CASE WHEN count(score_medio) < 3 THEN NULL WHEN min(score_medio) = max(score_medio) THEN 0.0 ELSE skewness(CAST(score_medio AS DOUBLE)) END AS skew,
       CASE WHEN count(score_medio) < 4 THEN NULL WHEN min(score_medio) = max(score_medio) THEN 0.0 ELSE kurtosis(CAST(score_medio AS DOUBLE)) END AS kurtosis FROM t
