SELECT mode, record_id, state, type, list_price,
    max(final_value) FILTER (target = 'beds') AS beds, max(final_value) FILTER (target = 'baths') AS baths,
    max(final_value) FILTER (target = 'garage') AS garage, max(final_value) FILTER (target = 'stories') AS stories,
    max(final_value) FILTER (target = 'sqft') AS sqft, max(final_value) FILTER (target = 'year_built') AS year_built,
    count(source)::INT AS imputed_count
FROM ${apply_hybrid_fills} JOIN ${archived_features} USING (record_id)
WHERE is_quality_filtered_text
GROUP BY mode, record_id, state, type, list_price
HAVING imputed_count > 0
