WITH features AS (SELECT * FROM listings JOIN ${build_text_feature_table} USING (record_id, state)),
numbers AS (
    SELECT record_id,
        COLUMNS('^(list_price|sqft|stories|beds|baths.*|garage|year_built|quality_score|text_length|.*_count|has_.*|is_.*)$')::DOUBLE
    FROM features
)
SELECT record_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS feature_value, value IS NULL AS was_filled
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (record_id)))
QUALIFY feature_value IS NOT NULL
UNION ALL
SELECT record_id, category || '=' || coalesce(value, 'missing'), 1, value IS NULL
FROM features UNPIVOT INCLUDE NULLS (value FOR category IN (state, type, sub_type, quality_label))
