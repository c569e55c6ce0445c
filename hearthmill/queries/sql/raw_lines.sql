-- The raw lines with their state, and their text trimmed at both ends.
SELECT r.*, coalesce(l.state, r.source_dataset) AS state,
    regexp_replace(coalesce(r.text, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed_text,
    [r.source_dataset, source_file, type, sub_type, text, list_price, sqft, stories, beds, baths, baths_full,
        baths_full_calc, garage, year_built, sale_status] AS content
FROM raw_listings r LEFT JOIN dataset_labels l USING (source_dataset)
