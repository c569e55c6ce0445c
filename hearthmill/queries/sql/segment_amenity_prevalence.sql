WITH members AS (
    SELECT state, type, record_id, list_price >= price_threshold AS is_high,
        count(*) OVER segment AS size, sum(is_high::INT) OVER segment AS high_size
    FROM ${segment_members}
    WINDOW segment AS (PARTITION BY state, type)
)
SELECT state, type, amenity, count(*) AS mention_count, count(*) / max(size) AS listing_share,
    count(*) FILTER (is_high) / max(high_size) AS high_value_share
FROM members JOIN ${amenity_mentions} USING (record_id)
GROUP BY state, type, amenity
