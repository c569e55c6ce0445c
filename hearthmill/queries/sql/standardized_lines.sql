-- The raw lines with canonical types, tidy text and plausible numbers.
SELECT *, lower(text) AS text_clean, length(text)::INT AS text_length,
    lower(text) IN ('no description provided.', 'shortsale.') AS is_placeholder_text, text = '' AS is_blank_text
FROM (
    SELECT line_id, seen_at, sale_status, state, source_dataset, source_file,
        CASE lower(type)
            WHEN 'condo' THEN 'condos' WHEN 'condo_townhome_rowhome_coop' THEN 'condos'
            WHEN 'multifamily' THEN 'multi_family' WHEN 'townhome' THEN 'townhomes' WHEN 'unknown' THEN NULL
            ELSE lower(type)
        END AS type,
        lower(sub_type) AS sub_type,
        trim(regexp_replace(coalesce(text, ''), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS text,
        if(list_price > 0, list_price, NULL) AS list_price,
        if(sqft > 0, sqft, NULL) AS sqft,
        if(stories >= 0, stories, NULL) AS stories,
        if(beds >= 0, beds, NULL) AS beds,
        if(baths >= 0, baths, NULL) AS baths,
        if(baths_full >= 0, baths_full, NULL) AS baths_full,
        if(baths_full_calc >= 0, baths_full_calc, NULL) AS baths_full_calc,
        if(garage >= 0, garage, NULL) AS garage,
        if(year_built BETWEEN 1700 AND 2035, year_built, NULL) AS year_built
    FROM ${parsed_lines}
)
