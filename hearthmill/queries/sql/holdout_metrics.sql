WITH cases AS (
    SELECT mode, target, stated_value, round(structured_weight * 10) AS k,
        abs(listed_value - coalesce(stated_value, least(greatest(
            round_even((k * structured_guess + (10 - k) * text_guess) / 10 / step, 0) * step, lowest), highest))) AS error
    FROM ${logged_cells} JOIN ${calibrate_blend_weights} USING (mode, target)
    WHERE fold = 'holdout' AND listed_value IS NOT NULL
)
SELECT mode, target, count(error) AS rows_evaluated, count(stated_value) / nullif(count(error), 0) AS regex_coverage,
    avg(error) AS mae, sqrt(avg(error * error)) AS rmse, avg((error <= tolerance)::INT) AS tolerance_accuracy
FROM ${modes_and_targets} LEFT JOIN cases USING (mode, target)
GROUP BY mode, target
