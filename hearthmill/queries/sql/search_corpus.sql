-- The listings that search looks at.
SELECT record_id, text_clean, 3 AS min_docs FROM ${listing_features} WHERE is_quality_filtered_text
