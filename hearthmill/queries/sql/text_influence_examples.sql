WITH bands(target, lowest, highest, min_gap, max_gap) AS (VALUES
    ('beds', 1, 8, 0.5, 2.5), ('baths', 0.5, 6, 0.5, 1.5), ('garage', 0, 4, 0.5, 2), ('stories', 1, 4, 0.5, 2),
    ('sqft', 400, 8000, 150, 1200), ('year_built', 1850, 2025, 8, 45)
),
candidates AS (
    SELECT *, abs(structured_prediction - text_prediction) AS model_gap,
        target = 'year_built' AND regexp_matches(text_clean, 'antique|historic|colonial|century|prewar|victorian|cape') AS text_signal
    FROM ${apply_hybrid_fills} JOIN ${archived_features} USING (record_id) JOIN bands USING (target)
    WHERE source = 'hybrid_model' AND confidence >= 0.22e0 AND lower(type) IS DISTINCT FROM 'land' AND text_length >= 80
        AND final_value BETWEEN lowest AND highest AND structured_prediction BETWEEN lowest AND highest
        AND text_prediction BETWEEN lowest AND highest AND model_gap BETWEEN min_gap AND max_gap
)
SELECT mode, target,
    (row_number() OVER (
        PARTITION BY mode, target ORDER BY text_signal DESC, confidence DESC, model_gap DESC, record_id))::INT AS example_rank,
    record_id,
    concat_ws(' | ', record_id, state, array_to_string(
        [upper(word[:1]) || lower(word[2:]) FOR word IN regexp_split_to_array(type, '[_ ]')], ' ')) AS record_label,
    final_value, structured_prediction, text_prediction, model_gap, confidence, text_signal
FROM candidates
QUALIFY example_rank <= 20
