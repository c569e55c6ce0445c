SELECT record_id,
    trim(regexp_replace(list_reduce(
        ['all prices, promotions and specifications are subject to change', 'information deemed reliable but not guaranteed',
            'listing information is deemed reliable', 'buyer to verify', 'equal housing opportunity', 'copyright \d{4}'],
        lambda rest, notice: regexp_replace(rest, notice || '[^.]*\.?', ' ', 'g'),
        replace(text_clean, '[redacted name]', ' ')
    ), ' +', ' ', 'g'), ' ') AS model_text,
    (length(text_clean) - length(model_text))::INT AS removed_chars
FROM ${normalize_listing_text}
