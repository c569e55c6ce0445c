SELECT DISTINCT * EXCLUDE (line_id, seen_at, sale_status, text_clean, text_length, is_placeholder_text, is_blank_text),
    sale_status, text_length, is_placeholder_text, is_blank_text
FROM ${standardized_lines}
