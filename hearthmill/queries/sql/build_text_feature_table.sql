WITH tagged AS (
    SELECT *, coalesce(mentioned, []) AS found
    FROM ${listing_features}
    LEFT JOIN (SELECT record_id, list(amenity) AS mentioned FROM ${amenity_mentions} GROUP BY record_id) USING (record_id)
)
SELECT record_id, state, text_length, is_placeholder_text, is_blank_text, has_duplicate_text_within_state,
    'has_fireplace' IN found AS has_fireplace,
    'has_granite' IN found AS has_granite,
    'has_stainless_steel' IN found AS has_stainless_steel,
    'has_hardwood' IN found AS has_hardwood,
    'has_quartz' IN found AS has_quartz,
    'has_walk_in_closet' IN found AS has_walk_in_closet,
    'has_finished_basement' IN found AS has_finished_basement,
    'has_lake_access' IN found AS has_lake_access,
    'has_pool' IN found AS has_pool,
    'has_garage' IN found AS has_garage,
    'has_deck' IN found AS has_deck,
    'has_patio' IN found AS has_patio,
    'has_fenced_yard' IN found AS has_fenced_yard,
    'has_acreage' IN found AS has_acreage,
    'has_new_construction' IN found AS has_new_construction,
    'has_investor_angle' IN found AS has_investor_angle,
    'has_fixer_upper_angle' IN found AS has_fixer_upper_angle,
    'has_hoa' IN found AS has_hoa,
    'has_views' IN found AS has_views,
    'has_updated_kitchen' IN found AS has_updated_kitchen,
    'has_open_floor_plan' IN found AS has_open_floor_plan,
    'has_primary_suite' IN found AS has_primary_suite,
    quality_score, quality_label, word_count, sentence_count, digit_count, amenity_hit_count, unique_word_count,
    is_quality_filtered_text
FROM tagged
