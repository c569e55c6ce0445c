SELECT record_id,
    len(regexp_extract_all(text, '[\pL\pN_]+'))::INT AS word_count,
    len(regexp_extract_all(text, '[.!?]+'))::INT AS sentence_count,
    len(regexp_extract_all(text, '\p{Nd}'))::INT AS digit_count,
    coalesce(hits, 0)::INT AS amenity_hit_count,
    list_unique(list_filter(
        regexp_extract_all(text_clean, '[\pL\pN_]+'), lambda word: regexp_full_match(word, '[a-z]{3,}')
    ))::INT AS unique_word_count
FROM ${normalize_listing_text}
LEFT JOIN (SELECT record_id, count(*) AS hits FROM ${amenity_mentions} GROUP BY record_id) USING (record_id)
