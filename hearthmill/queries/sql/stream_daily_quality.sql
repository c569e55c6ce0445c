SELECT state, make_timestamp(epoch_us(seen_at))::DATE AS seen_day, count(*) AS line_count,
    count(*) FILTER (is_blank_text) AS blank_count, count(*) FILTER (is_placeholder_text) AS placeholder_count,
    count(*) - count(sqft) AS missing_sqft_count, count(*) - count(year_built) AS missing_year_count,
    avg(list_price) AS avg_list_price
FROM (SELECT DISTINCT * FROM ${standardized_lines} WHERE seen_at IS NOT NULL)
GROUP BY ALL
