-- One row per group of duplicate lines. The early_ columns look only at lines seen before March 2026.
WITH flagged AS (
    SELECT *, coalesce(seen_at < TIMESTAMPTZ '2026-03-01 00:00:00+00', false) AS is_early,
        NOT is_blank_text AND count(*) OVER same_text > 1 AS has_duplicate_text_within_state,
        NOT is_blank_text AND count(if(is_early, 1, NULL)) OVER same_text > 1 AS early_flag
    FROM ${standardized_lines}
    WINDOW same_text AS (PARTITION BY state, text_clean)
)
SELECT * EXCLUDE (line_id, seen_at, is_early),
    min(line_id) AS first_line, min(line_id) FILTER (is_early) AS early_first_line
FROM flagged
GROUP BY ALL
