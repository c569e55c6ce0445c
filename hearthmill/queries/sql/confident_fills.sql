SELECT record_id, mode, target, state, type, final_value, source, confidence, regex_candidate, structured_prediction,
    text_prediction, text
FROM ${apply_hybrid_fills} JOIN ${archived_features} USING (record_id)
WHERE was_imputed AND confidence >= 0.8e0
