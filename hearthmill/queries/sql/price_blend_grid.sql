WITH errors AS (
    SELECT weight_step, count(*) AS row_count, sqrt(avg(
        (exp(weight_step / 10 * structured_log_guess + (1 - weight_step / 10) * text_log_guess) - 1 - actual_price) ** 2
    )) AS rmse
    FROM (SELECT *, unnest(range(11)) AS weight_step FROM price_guesses)
    WHERE fold = 'validation' AND actual_price + text_log_guess + structured_log_guess IS NOT NULL
    GROUP BY weight_step
)
SELECT weight_step::INT AS weight_step, weight_step / 10 AS structured_weight, coalesce(row_count, 0) AS row_count, rmse,
    if(rmse IS NULL, weight_step = 5, row_number() OVER (ORDER BY rmse, weight_step) = 1) AS is_best
FROM range(11) AS steps(weight_step) LEFT JOIN errors USING (weight_step)
