SELECT mode, target, count(record_id) FILTER (was_imputed OR final_value IS NULL) AS missing_before,
    count(*) FILTER (source = 'regex') AS regex_imputed, count(*) FILTER (source = 'hybrid_model') AS hybrid_model_imputed,
    count(record_id) - count(final_value) AS missing_after, avg(confidence) AS avg_confidence
FROM ${modes_and_targets} LEFT JOIN ${apply_hybrid_fills} USING (mode, target)
GROUP BY mode, target
