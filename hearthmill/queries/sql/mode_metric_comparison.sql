WITH metrics AS ${holdout_metrics}
SELECT target,
    a.tolerance_accuracy AS analysis_accuracy, p.tolerance_accuracy AS price_safe_accuracy,
    a.tolerance_accuracy - p.tolerance_accuracy AS accuracy_delta,
    a.mae AS analysis_mae, p.mae AS price_safe_mae, a.mae - p.mae AS mae_delta,
    a.rmse AS analysis_rmse, p.rmse AS price_safe_rmse, a.rmse - p.rmse AS rmse_delta,
    accuracy_delta IS NOT NULL
        AND row_number() OVER (ORDER BY round(abs(accuracy_delta), 9) DESC NULLS LAST, display_order) = 1 AS is_largest_shift
FROM metrics a JOIN metrics p USING (target) JOIN ${target_traits} USING (target)
WHERE a.mode = 'analysis_safe' AND p.mode = 'price_model_safe'
