SELECT row_index, actual_price, exp(text_log_guess) - 1 AS text_only_price,
    exp(structured_log_guess) - 1 AS structured_only_price,
    exp(structured_weight * structured_log_guess + (1 - structured_weight) * text_log_guess) - 1 AS predicted_price,
    structured_weight
FROM (SELECT *, (SELECT structured_weight FROM ${price_blend_grid} WHERE is_best) AS structured_weight FROM price_guesses)
WHERE fold = 'test' AND actual_price + text_log_guess + structured_log_guess IS NOT NULL
