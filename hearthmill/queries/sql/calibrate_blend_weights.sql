WITH trials AS (
    SELECT mode, target, k, count(listed_value) AS known_rows, count(listed_value) FILTER (fold = 'calibration') AS cases,
        avg(abs(listed_value - coalesce(stated_value, least(greatest(
            round_even((k * structured_prediction + (10 - k) * text_prediction) / 10 / step, 0) * step, lowest), highest)
        ))) FILTER (fold = 'calibration') AS error
    FROM (SELECT *, unnest(range(11)) AS k FROM ${logged_cells})
    GROUP BY mode, target, k
    QUALIFY row_number() OVER (PARTITION BY mode, target ORDER BY error, k) = 1
)
SELECT mode, target, coalesce(cases, 0) AS case_count,
    if(cases > 0 AND known_rows >= 200, k, 5) / 10 AS structured_weight,
    if(cases > 0 AND known_rows >= 200, error, error_scale) AS validation_mae
FROM ${modes_and_targets} LEFT JOIN trials USING (mode, target)
