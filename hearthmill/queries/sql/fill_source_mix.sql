SELECT mode, target, outcome, gap_count, gap_count / nullif(missing_before, 0) AS gap_share
FROM (
    SELECT mode, target, missing_before, regex_imputed AS regex, hybrid_model_imputed AS hybrid_model, missing_after AS unfilled
    FROM ${imputation_report}
) UNPIVOT (gap_count FOR outcome IN (regex, hybrid_model, unfilled))
