WITH clean AS ${clean_raw_listings},
summary AS (
    SELECT count(*) AS "rows", (SELECT count(*) FROM raw_listings) - count(*) AS removed_duplicates,
        count(*) FILTER (is_blank_text) AS is_blank_text, count(*) FILTER (is_placeholder_text) AS is_placeholder_text,
        count(*) FILTER (has_duplicate_text_within_state) AS has_duplicate_text_within_state
    FROM clean
),
null_counts AS (SELECT count(*) - count(COLUMNS(*)) FROM clean)
SELECT 'summary' AS section, * FROM summary UNPIVOT (row_count FOR item IN (*))
UNION ALL SELECT 'null_counts', * FROM null_counts UNPIVOT (row_count FOR item IN (*))
UNION ALL SELECT 'rows_by_state', state, count(*) FROM clean GROUP BY state
