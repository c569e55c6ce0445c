SELECT line_id, state, type, sub_type, text, list_price, beds, baths
FROM ${raw_lines}
WHERE lower(trimmed_text) IN ('no description provided.', 'shortsale.')
