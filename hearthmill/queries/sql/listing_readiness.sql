WITH flagged AS (
    SELECT *, list_count([beds, baths, sqft, year_built]) AS core_fields
    FROM listings JOIN (SELECT * EXCLUDE (text) FROM ${normalize_listing_text}) USING (record_id)
)
SELECT state, count(*) AS listing_count,
    avg((beds IS NULL)::INT) AS missing_beds, avg((baths IS NULL)::INT) AS missing_baths,
    avg((sqft IS NULL)::INT) AS missing_sqft, avg((garage IS NULL)::INT) AS missing_garage,
    avg((stories IS NULL)::INT) AS missing_stories, avg((year_built IS NULL)::INT) AS missing_year_built,
    avg(is_blank_text::INT) AS blank_share, avg(is_placeholder_text::INT) AS placeholder_share,
    avg(has_duplicate_text_within_state::INT) AS duplicate_text_share, median(text_length) AS median_text_length,
    avg((core_fields = 4)::INT) AS all_core_share, avg((core_fields >= 3)::INT) AS three_core_share,
    avg((core_fields >= 2 AND NOT is_blank_text)::INT) AS text_two_core_share
FROM (SELECT * FROM flagged WHERE state <> 'All' UNION ALL SELECT * REPLACE ('All' AS state) FROM flagged)
GROUP BY state
