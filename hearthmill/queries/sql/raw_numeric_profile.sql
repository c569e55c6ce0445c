SELECT state, min(list_price) AS min_price, median(list_price) AS median_price, max(list_price) AS max_price,
    median(sqft) AS median_sqft, 100 * avg((sqft IS NULL)::INT) AS missing_sqft_pct
FROM ${parsed_lines}
GROUP BY state
