-- The priced listings with a good description, once per segment, with the segment's price thresholds.
SELECT *, quantile_cont(list_price, 0.9) OVER segment AS term_threshold,
    quantile_cont(list_price, 0.85) OVER segment AS price_threshold
FROM (
    SELECT * REPLACE (unnest(list_distinct([type, 'All'])) AS type)
    FROM (
        SELECT record_id, unnest(list_distinct([state, 'All'])) AS state, type, list_price, text_clean
        FROM ${listing_features}
        WHERE is_quality_filtered_text AND list_price IS NOT NULL
    )
)
WINDOW segment AS (PARTITION BY state, type)
