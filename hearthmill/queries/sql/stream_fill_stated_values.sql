WITH listings AS (SELECT DISTINCT line_id AS record_id, * EXCLUDE (line_id) FROM ${standardized_lines}),
cells AS (SELECT *, coalesce(listed_value, stated_value) AS value FROM ${listed_and_stated})
SELECT record_id AS line_id, state,
    max(value) FILTER (target = 'beds') AS beds, max(value) FILTER (target = 'baths') AS baths,
    max(value) FILTER (target = 'sqft') AS sqft, max(value) FILTER (target = 'garage') AS garage,
    max(value) FILTER (target = 'stories') AS stories, max(value) FILTER (target = 'year_built') AS year_built,
    (count(value) - count(listed_value))::INT AS filled_count, (count(*) - count(value))::INT AS missing_count,
    amenity_hit_count
FROM cells JOIN listings USING (record_id) JOIN ${text_counters} USING (record_id)
GROUP BY record_id, state, amenity_hit_count
