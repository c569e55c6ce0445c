SELECT state, text_clean, count(*) AS line_count, min(line_id) AS first_line_id, min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at
FROM (SELECT DISTINCT * FROM ${standardized_lines} WHERE NOT is_blank_text)
GROUP BY state, text_clean
HAVING line_count >= 2
