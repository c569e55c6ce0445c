WITH texts AS (SELECT record_id, text_clean || ' ' AS padded FROM ${normalize_listing_text}),
found AS (
    SELECT record_id, 'garage' AS target, 0.94e0 AS worded_confidence,
        list_min(list_transform(
            regexp_extract_all(padded, '(one|two|three|four|five|six)(-car| car|-bay) garage', 1),
            lambda word: list_position(['one', 'two', 'three', 'four', 'five', 'six'], word))) AS worded,
        coalesce(
            regexp_extract_all(padded, '(\d+(\.\d+)?) ?- ?car garage[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '(\d+(\.\d+)?) ?car garage[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, 'garage for (\d+(\.\d+)?)', 1)[1],
            regexp_extract_all(padded, '(\d+(\.\d+)?) ?bay garage[^\pL\pN_]', 1)[1])::DOUBLE AS number
    FROM texts
    UNION ALL
    SELECT record_id, 'stories', 0.95e0,
        CASE
            WHEN regexp_matches(padded, '(single|one)[- ]story|single-level') THEN 1
            WHEN regexp_matches(padded, 'two[- ]story') THEN 2
            WHEN regexp_matches(padded, 'three[- ]story') THEN 3
            WHEN contains(padded, 'split-level') THEN 2
        END,
        coalesce(
            regexp_extract_all(padded, '(\d+(\.\d+)?) ?story[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '(\d+(\.\d+)?) ?stories[^\pL\pN_]', 1)[1])::DOUBLE
    FROM texts
)
SELECT record_id, target, coalesce(worded, least(round_even(number / step, 0) * step, highest)) AS stated_value,
    if(worded IS NULL, 0.95e0, worded_confidence) AS confidence
FROM found JOIN ${target_traits} USING (target)
WHERE coalesce(worded, number) IS NOT NULL
