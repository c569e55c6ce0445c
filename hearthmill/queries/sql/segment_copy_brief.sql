WITH segments AS (
    SELECT state, type, count(*) AS listing_count, price_threshold,
        count(*) FILTER (list_price >= price_threshold) AS high_value_count,
        (list(record_id ORDER BY record_id) FILTER (list_price >= price_threshold))[:12] AS example_ids
    FROM ${segment_members}
    GROUP BY state, type, price_threshold
),
amenities AS (
    SELECT state, type, list(amenity ORDER BY high_value_share DESC, amenity)[:6] AS amenities
    FROM ${segment_amenity_prevalence}
    WHERE high_value_share > 0
    GROUP BY state, type
),
terms AS (SELECT state, type, list(term ORDER BY term_rank)[:6] AS terms FROM ${segment_term_lift} GROUP BY state, type)
SELECT state, type, listing_count, price_threshold, high_value_count, coalesce(amenities, []) AS top_amenities,
    coalesce(terms, []) AS top_terms, example_ids
FROM segments LEFT JOIN amenities USING (state, type) LEFT JOIN terms USING (state, type)
