SELECT line_id, state, source_dataset, source_file, type, list_price,
    count(*) OVER (PARTITION BY content) AS group_size, min(line_id) OVER (PARTITION BY content) AS first_line_id
FROM ${raw_lines}
QUALIFY group_size > 1
