-- The complete guesses for a known mode and target, each once, raw and clamped, with the target's traits.
SELECT *, least(greatest(round_even(structured_guess / step, 0) * step, lowest), highest) AS structured_prediction,
    least(greatest(round_even(text_guess / step, 0) * step, lowest), highest) AS text_prediction,
    abs(structured_prediction - text_prediction) AS model_gap
FROM (SELECT DISTINCT * FROM attribute_guesses) JOIN ${modes_and_targets} USING (mode, target)
WHERE structured_guess IS NOT NULL AND text_guess IS NOT NULL
