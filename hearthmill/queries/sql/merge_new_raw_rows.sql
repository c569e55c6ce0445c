SELECT state, source_dataset, source_file,
    row_number() OVER (
        ORDER BY early_first_line IS NULL, source_dataset, source_file, coalesce(early_first_line, first_line)
    ) AS record_id,
    type, sub_type, text, text_clean, list_price, sqft, stories, beds, baths, baths_full, baths_full_calc, garage,
    year_built, text_length, is_placeholder_text, is_blank_text, has_duplicate_text_within_state,
    CASE
        WHEN early_first_line IS NULL THEN 'inserted'
        WHEN has_duplicate_text_within_state AND NOT early_flag THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM ${duplicate_line_groups}
