WITH texts AS (
    SELECT record_id, model_text, unnest(['beds', 'baths', 'sqft', 'garage', 'stories', 'year_built']) AS target
    FROM ${strip_boilerplate}
),
phrased AS (
    SELECT record_id, target, list(token ORDER BY rule_no) AS phrase_tokens
    FROM texts JOIN hint_phrases USING (target)
    WHERE contains(model_text, phrase)
    GROUP BY ALL
),
hinted AS (
    SELECT *, flatten([
        phrase_tokens,
        flatten(list_transform(
            regexp_extract_all(model_text, '(^|[^\pL\pN_])(\d+) ?unit([^\pL\pN_]|$)', 2)[:1],
            lambda units: ['unit_count_' || least(units::DOUBLE, 10)::INT, 'hint_multi_unit'])),
        if(regexp_matches(model_text, 'duplex|triplex|fourplex|quadplex'), ['hint_multi_unit_named'], []),
        [
            'year_mention_' || word[:3] || '0s' FOR word IN regexp_extract_all(model_text, '[\pL\pN_]+')
            IF target = 'year_built' AND regexp_full_match(word, '1[89]\d\d|20[0-3]\d')
        ],
        if(target = 'year_built' AND contains(model_text, 'century'), ['hint_century_language'], []),
        if(target = 'sqft' AND regexp_matches(model_text, '(^|[^\pL\pN_])\d+(\.\d+)? ?acre'), ['hint_acre_count'], []),
        if(target = 'sqft' AND regexp_matches(model_text, 'open[- ]concept'), ['hint_open_concept'], []),
        if(target = 'baths' AND regexp_matches(model_text, 'washer[/ ]dryer hookup'), ['hint_washer_dryer'], []),
        if(target = 'baths' AND contains(model_text, 'primary bath'), ['hint_primary_bath'], [])
    ]) AS tokens
    FROM texts LEFT JOIN phrased USING (record_id, target)
)
SELECT record_id, target, trim(array_to_string([model_text] || tokens, ' '), ' ') AS corpus, len(tokens)::INT AS token_count
FROM hinted
