SELECT count(DISTINCT (source_dataset, source_file)) AS file_count, count(*) AS row_count,
    count(*) - count(DISTINCT content) AS exact_duplicate_rows,
    count(*) - count(DISTINCT trimmed_text) AS duplicate_text_rows,
    count(*) FILTER (lower(trimmed_text) IN ('no description provided.', 'shortsale.')) AS placeholder_text_rows,
    count(*) FILTER (trimmed_text = '') AS blank_text_rows,
    coalesce(list(DISTINCT state ORDER BY state), []) AS states
FROM ${raw_lines}
