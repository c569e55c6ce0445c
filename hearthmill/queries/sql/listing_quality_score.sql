SELECT record_id, quality_score, quality_label, is_quality_filtered_text FROM ${listing_features}
