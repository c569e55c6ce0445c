SELECT state, count(*) - count(text) AS missing_text,
    count(*) FILTER (trimmed_text = '') AS blank_text,
    count(*) FILTER (length(trimmed_text) < 40) AS short_text,
    count(*) FILTER (length(trimmed_text) > 2000) AS long_text,
    count(*) FILTER (lower(trimmed_text) IN ('no description provided.', 'shortsale.')) AS placeholder_text,
    avg(length(trimmed_text)) AS avg_length,
    quantile_cont(length(trimmed_text), 0.5) AS median_length,
    quantile_cont(length(trimmed_text), 0.9) AS p90_length
FROM ${raw_lines}
GROUP BY state
