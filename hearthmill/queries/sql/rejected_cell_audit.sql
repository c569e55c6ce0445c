WITH cells AS (
    SELECT line_id, source_dataset, field, value,
        regexp_replace(value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
        TRY_CAST(regexp_extract(trimmed, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS number,
        CASE
            WHEN number IS NULL OR NOT isfinite(number) THEN 'not_a_number'
            WHEN number < 0 OR (field IN ('list_price', 'sqft') AND number = 0)
                OR (field = 'year_built' AND number NOT BETWEEN 1700 AND 2035) THEN 'out_of_range'
        END AS reason
    FROM raw_listings
    UNPIVOT (value FOR field IN (list_price, sqft, stories, beds, baths, baths_full, baths_full_calc, garage, year_built))
)
SELECT source_dataset, field, reason, count(*) AS cell_count, count(DISTINCT value) AS distinct_values,
    arg_min(value, line_id) AS example_value
FROM cells
WHERE trimmed <> '' AND reason IS NOT NULL
GROUP BY ALL
