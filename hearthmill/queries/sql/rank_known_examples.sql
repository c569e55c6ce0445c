WITH bands(target, band_low, band_high, max_error, max_gap) AS (VALUES
    ('year_built', 1850, 2025, 20, 80), ('beds', 1, 8, 1, 3), ('baths', 0.5, 6, 1, 2), ('sqft', 400, 8000, 500, 2000)
),
cases AS (
    SELECT mode, target, record_id, text_length, listed_value AS actual_value, structured_prediction, text_prediction,
        round_even((structured_prediction + text_prediction) / 2 / step, 0) * step AS hybrid_prediction,
        abs(hybrid_prediction - actual_value) AS prediction_error,
        abs(structured_prediction - actual_value) AS structured_error, abs(text_prediction - actual_value) AS text_error,
        model_gap,
        least(greatest(1 / (1 + model_gap / greatest(median(model_gap) OVER (PARTITION BY mode, target), 1)), 0.12), 0.9)
            AS confidence
    FROM ${logged_cells} JOIN ${archived_features} USING (record_id)
    WHERE fold = 'holdout' AND listed_value IS NOT NULL AND stated_value IS NULL AND lower(type) IS DISTINCT FROM 'land'
),
best AS (
    SELECT cases.* FROM cases JOIN bands USING (target)
    WHERE text_length >= 120 AND prediction_error <= max_error AND model_gap <= max_gap
        AND least(actual_value, structured_prediction, text_prediction) >= band_low
        AND greatest(actual_value, structured_prediction, text_prediction) <= band_high
    QUALIFY row_number() OVER (PARTITION BY mode, target ORDER BY prediction_error, model_gap, record_id) <= 50
)
SELECT mode, target, record_id,
    (row_number() OVER (PARTITION BY mode, target ORDER BY prediction_error, model_gap DESC, record_id))::INT AS example_rank,
    * EXCLUDE (mode, target, record_id, text_length)
FROM best
