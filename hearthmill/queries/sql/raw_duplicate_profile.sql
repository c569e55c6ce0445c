SELECT state, count(*) AS row_count, count(*) - count(DISTINCT content) AS duplicate_full_rows,
    count(*) - count(DISTINCT trimmed_text) AS duplicate_text_rows,
    100 * duplicate_text_rows / row_count AS duplicate_text_pct
FROM ${raw_lines}
GROUP BY state
