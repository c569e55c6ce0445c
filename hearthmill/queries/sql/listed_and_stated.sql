-- One row per listing and target, with the listed value and what the text states.
SELECT record_id, target, listed_value, stated_value, confidence AS stated_confidence
FROM (SELECT record_id, beds, baths, sqft, garage, stories, year_built FROM listings)
UNPIVOT INCLUDE NULLS (listed_value FOR target IN (beds, baths, sqft, garage, stories, year_built))
LEFT JOIN (
    SELECT * FROM ${extract_beds_baths}
    UNION ALL SELECT * EXCLUDE (grouped_value) FROM ${extract_sqft}
    UNION ALL SELECT * FROM ${extract_garage_stories}
    UNION ALL SELECT * FROM ${extract_year_built}
) USING (record_id, target)
