SELECT state, type, count(*) AS row_count,
    (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, type))::INT AS type_rank, type_rank <= 5 AS is_top_five
FROM ${raw_lines}
WHERE type IS NOT NULL
GROUP BY state, type
