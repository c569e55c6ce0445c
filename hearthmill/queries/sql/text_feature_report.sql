WITH features AS ${listing_features},
members AS (
    SELECT 'total' AS section, 'all' AS item, record_id FROM features
    UNION ALL SELECT 'total', 'quality_filtered', record_id FROM features WHERE is_quality_filtered_text
    UNION ALL SELECT 'quality_label', quality_label, record_id FROM features
    UNION ALL SELECT 'state', state, record_id FROM features
    UNION ALL SELECT 'amenity', amenity, record_id FROM ${amenity_mentions}
    UNION ALL SELECT 'total', unnest(['all', 'quality_filtered']), NULL
    UNION ALL SELECT 'quality_label', unnest(['placeholder', 'weak', 'usable', 'rich']), NULL
    UNION ALL SELECT 'amenity', amenity, NULL FROM amenity_phrases
)
SELECT section, item, count(quality_score) AS listing_count,
    listing_count / nullif((SELECT count(*) FROM listings), 0) AS listing_share,
    avg(quality_score) AS avg_quality_score, avg(word_count) AS avg_word_count
FROM members LEFT JOIN features USING (record_id)
GROUP BY section, item
