WITH prices AS (
    SELECT state, list_price, quantile_cont(list_price, 0.25) OVER own AS q1, median(list_price) OVER own AS median_price,
        quantile_cont(list_price, 0.75) OVER own AS q3,
        list_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM listings
    WHERE list_price IS NOT NULL
    WINDOW own AS (PARTITION BY state)
)
SELECT state, count(*) AS price_count, least(min(list_price) FILTER (is_inside), q1) AS whisker_low, q1, median_price, q3,
    greatest(max(list_price) FILTER (is_inside), q3) AS whisker_high, count(*) FILTER (NOT is_inside) AS outlier_count
FROM prices
GROUP BY state, q1, median_price, q3
