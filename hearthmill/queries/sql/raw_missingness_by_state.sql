SELECT state, field, count(*) AS row_count, count(*) - count(value) AS missing_rows,
    100 * missing_rows / row_count AS missing_pct
FROM ${raw_lines}
UNPIVOT INCLUDE NULLS (value FOR field IN (
    type, sub_type, text, list_price, sqft, stories, beds, baths, baths_full, baths_full_calc, garage, year_built))
GROUP BY state, field
