WITH prices AS (
    SELECT actual_price, text_only_price AS text_only, structured_only_price AS structured_only,
        predicted_price AS text_plus_structured
    FROM ${logged_price_predictions}
),
scores AS (
    SELECT model, count(price) AS row_count, avg(abs(price - actual_price)) AS mae,
        sqrt(avg((price - actual_price) ** 2)) AS rmse,
        if(count(DISTINCT actual_price) > 1, 1 - avg((price - actual_price) ** 2) / var_pop(actual_price), NULL) AS r2
    FROM (SELECT unnest(['text_only', 'structured_only', 'text_plus_structured']) AS model)
    LEFT JOIN (FROM prices UNPIVOT (price FOR model IN (text_only, structured_only, text_plus_structured))) USING (model)
    GROUP BY model
)
SELECT *, r2 - (SELECT r2 FROM scores WHERE model = 'text_only') AS r2_vs_text,
    r2 - (SELECT r2 FROM scores WHERE model = 'structured_only') AS r2_vs_structured,
    r2 IS NOT NULL AND row_number() OVER (ORDER BY round(r2, 9) DESC, model) = 1 AS is_best
FROM scores
