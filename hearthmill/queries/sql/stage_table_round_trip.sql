SELECT 'parquet' AS file_format, * FROM listings
UNION ALL
SELECT 'csv', * REPLACE (
    nullif(state, '') AS state, nullif(source_dataset, '') AS source_dataset, nullif(source_file, '') AS source_file,
    nullif(type, '') AS type, nullif(sub_type, '') AS sub_type, nullif(text, '') AS text)
FROM listings
