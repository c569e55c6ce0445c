SELECT record_id, tidy AS text, lower(tidy) AS text_clean, length(tidy)::INT AS text_length,
    text_clean IN ('no description provided.', 'shortsale.') AS is_placeholder_text, tidy = '' AS is_blank_text,
    tidy <> '' AND count(*) OVER (PARTITION BY state, lower(tidy)) > 1 AS has_duplicate_text_within_state
FROM (
    SELECT record_id, state, trim(regexp_replace(coalesce(text, ''), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS tidy
    FROM listings
)
