WITH candidates AS (
    SELECT record_id, text_clean, phrase, amenity, whole_word, string_split(text_clean, phrase[1]) AS gaps
    FROM ${normalize_listing_text} JOIN amenity_phrases ON phrase <> '' AND contains(text_clean, phrase)
),
starts AS (
    SELECT *, (sum(length(gap) + 1) OVER (PARTITION BY record_id, phrase ORDER BY place))::INT AS start
    FROM (SELECT * EXCLUDE (gaps, text_clean), unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place FROM candidates)
)
SELECT DISTINCT record_id, amenity
FROM starts JOIN ${normalize_listing_text} USING (record_id)
WHERE substr(text_clean, start, length(phrase)) = phrase
    AND NOT regexp_matches(text_clean[start - 1], '[\pL\pN_]')
    AND NOT (whole_word AND regexp_matches(text_clean[start + length(phrase)], '[\pL\pN_]'))
