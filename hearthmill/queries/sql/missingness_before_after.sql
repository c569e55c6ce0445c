WITH shares AS (
    SELECT mode, target,
        count(record_id) FILTER (was_imputed OR final_value IS NULL) / greatest(count(record_id), 1) AS starting_share,
        (count(record_id) - count(final_value)) / greatest(count(record_id), 1) AS current_share,
        starting_share - current_share AS recovered_share, current_share = 0 AS is_fully_recovered
    FROM ${modes_and_targets} LEFT JOIN ${apply_hybrid_fills} USING (mode, target)
    WHERE target IN ('sqft', 'year_built', 'beds', 'baths')
    GROUP BY mode, target
)
SELECT *, coalesce(sum(recovered_share) OVER own / nullif(sum(starting_share) OVER own, 0), 0) AS recovered_ratio,
    (sum(is_fully_recovered::INT) OVER own)::INT AS fully_recovered_fields
FROM shares
WINDOW own AS (PARTITION BY mode)
