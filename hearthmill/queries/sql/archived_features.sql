-- The archived listings with their text forms, counters and quality columns.
WITH listings AS (SELECT * FROM archived_listings) SELECT * FROM ${listing_features}
