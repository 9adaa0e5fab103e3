-- Total clicks against mean score, with the pass target, for enrolments with a score.
WITH t AS (@analytic_table@)
SELECT id_student, code_module, code_presentation, vle_total_clics, score_medio, target_bin FROM t WHERE score_medio IS NOT NULL
