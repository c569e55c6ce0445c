SELECT mode, target, display_order, label, tolerance_accuracy, mae, regex_coverage, missing_before, regex_imputed,
    hybrid_model_imputed, structured_weight, validation_mae,
    (sum(regex_imputed + hybrid_model_imputed) OVER (PARTITION BY mode))::BIGINT AS mode_filled_total,
    avg(tolerance_accuracy) OVER (PARTITION BY mode) AS mode_avg_accuracy,
    tolerance_accuracy IS NOT NULL
        AND row_number() OVER (PARTITION BY mode ORDER BY tolerance_accuracy DESC NULLS LAST, display_order) = 1 AS is_strongest,
    tolerance_accuracy IS NOT NULL
        AND row_number() OVER (PARTITION BY mode ORDER BY tolerance_accuracy NULLS LAST, display_order) = 1 AS is_weakest
FROM ${modes_and_targets}
JOIN ${holdout_metrics} USING (mode, target)
JOIN ${imputation_report} USING (mode, target)
JOIN ${calibrate_blend_weights} USING (mode, target)
