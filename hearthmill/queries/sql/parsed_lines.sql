-- The raw lines with their numeric cells read as finite decimal numbers, plausible or not.
WITH trimmed AS (
    SELECT * EXCLUDE (type, sub_type, list_price, sqft, stories, beds, baths, baths_full, baths_full_calc, garage, year_built),
        regexp_replace(
            COLUMNS('^(type|sub_type|list_price|sqft|stories|beds|baths.*|garage|year_built)$'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM ${raw_lines}
)
SELECT * EXCLUDE (list_price, sqft, stories, beds, baths, baths_full, baths_full_calc, garage, year_built),
    list_filter(
        [TRY_CAST(regexp_extract(
            COLUMNS('^(list_price|sqft|stories|beds|baths.*|garage|year_built)$'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)],
        lambda number: isfinite(number))[1]
FROM trimmed
