WITH cells AS (
    SELECT *, round(structured_weight * 10) AS k, greatest(validation_mae, error_scale) AS scale,
        CASE
            WHEN listed_value IS NOT NULL THEN NULL WHEN stated_value IS NOT NULL THEN 'regex'
            WHEN fold IS NOT NULL THEN 'hybrid_model'
        END AS source
    FROM ${logged_cells} JOIN ${calibrate_blend_weights} USING (mode, target)
)
SELECT record_id, mode, target,
    coalesce(
        listed_value, stated_value, round_even((k * structured_prediction + (10 - k) * text_prediction) / 10 / step, 0) * step
    ) AS final_value,
    source IS NOT NULL AS was_imputed, source,
    CASE source
        WHEN 'regex' THEN stated_confidence
        WHEN 'hybrid_model' THEN greatest(0.88e0 - model_gap / (2.5e0 * scale) - validation_mae / (6 * scale), 0.12e0)
    END AS confidence,
    if(source = 'regex', stated_value, NULL) AS regex_candidate,
    if(source = 'hybrid_model', structured_prediction, NULL) AS structured_prediction,
    if(source = 'hybrid_model', text_prediction, NULL) AS text_prediction
FROM cells
