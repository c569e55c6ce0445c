WITH differences AS (
    SELECT target, max(final_value) - min(final_value) AS difference
    FROM ${apply_hybrid_fills}
    GROUP BY record_id, target
    HAVING count(final_value) = 2
)
SELECT target, count(difference) AS compared_rows, count(*) FILTER (difference > 1e-9) AS different_rows,
    coalesce(avg(difference), 0) AS avg_abs_diff
FROM ${target_traits} LEFT JOIN differences USING (target)
GROUP BY target
