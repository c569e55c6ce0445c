WITH figures AS (
    SELECT *, metric IN ('tolerance_accuracy', 'regex_coverage') AS is_rate,
        1.96 * sqrt(if(is_rate, metric_value * (1 - metric_value), NULL) / rows_evaluated) AS margin
    FROM (SELECT *, rmse / nullif(mae, 0) AS rmse_to_mae_ratio FROM ${holdout_metrics} WHERE rows_evaluated > 0)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (tolerance_accuracy, regex_coverage, mae, rmse, rmse_to_mae_ratio))
)
SELECT mode, target, metric, metric_value,
    if(is_rate, greatest(metric_value - margin, 0), NULL) AS ci_low,
    if(is_rate, least(metric_value + margin, 1), NULL) AS ci_high,
    if(metric_value IS NULL, NULL, rank() OVER (
        PARTITION BY mode, metric ORDER BY round(if(is_rate, -metric_value, metric_value), 9) NULLS LAST))::INT AS target_rank
FROM figures
