SELECT target, count(listed_value) AS known_rows, count(record_id) - known_rows AS missing_rows,
    count(stated_value - listed_value) AS compared_rows, count(stated_value) - compared_rows AS recoverable_rows,
    compared_rows / nullif(known_rows, 0) AS regex_coverage, avg(abs(stated_value - listed_value)) AS mae,
    avg((abs(stated_value - listed_value) <= tolerance)::INT) AS tolerance_accuracy
FROM ${target_traits} LEFT JOIN ${listed_and_stated} USING (target)
GROUP BY target
