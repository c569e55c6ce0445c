WITH words AS (
    SELECT state, type, list_price >= term_threshold AS is_high, unnest(regexp_extract_all(text_clean, '[\pL\pN_]+')) AS term
    FROM ${segment_members}
),
shares AS (
    SELECT state, type, term, count(*) FILTER (is_high) AS high_count, count(*) FILTER (NOT is_high) AS rest_count,
        high_count / greatest(sum(high_count) OVER segment, 1) AS high_value_share,
        rest_count / greatest(sum(rest_count) OVER segment, 1) AS rest_share,
        high_value_share / greatest(rest_share, 1e-9) AS lift
    FROM words
    WHERE regexp_full_match(term, '[a-z]{4,}') AND term NOT IN (
        'with', 'this', 'that', 'from', 'your', 'have', 'home', 'homes', 'property', 'properties', 'listing', 'listings',
        'into', 'just', 'their', 'they', 'them', 'will', 'were', 'three', 'four', 'bedroom', 'bedrooms', 'bathroom',
        'bathrooms', 'bath', 'baths', 'square', 'feet', 'foot')
    GROUP BY state, type, term
    WINDOW segment AS (PARTITION BY state, type)
)
SELECT state, type, (row_number() OVER (PARTITION BY state, type ORDER BY lift DESC, high_count DESC, term))::INT AS term_rank,
    term, high_count, rest_count, high_value_share, rest_share, lift
FROM shares
WHERE high_count >= 30 AND lift >= 1.5
QUALIFY term_rank <= 15
