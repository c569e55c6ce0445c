SELECT state, source_dataset, listing_count, (sum(listing_count) OVER (PARTITION BY state))::BIGINT AS state_listing_count,
    coalesce(abbr, state) AS abbr, printf('%02d', fips) AS fips, lat, lon
FROM (SELECT state, source_dataset, count(*) AS listing_count FROM listings GROUP BY ALL)
LEFT JOIN state_info USING (state)
