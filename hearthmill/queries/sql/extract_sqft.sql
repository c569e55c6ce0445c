WITH texts AS (SELECT record_id, text_clean || ' ' AS padded FROM ${normalize_listing_text}),
found AS (
    SELECT record_id,
        replace(coalesce(
            regexp_extract_all(padded, '(\d{3,5}(,\d{3})?(\.\d+)?) ?(sq\.? ?ft|square feet)[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '(\d{3,5}(,\d{3})?(\.\d+)?) ?sf[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '(\d{3,5}(,\d{3})?(\.\d+)?) ?square[ -]foot[^\pL\pN_]', 1)[1]
        ), ',', '')::DOUBLE AS established,
        replace(coalesce(
            regexp_extract_all(padded, '((\d{1,3}(,\d{3})+|\d{3,5})(\.\d+)?) ?(sq\.? ?ft|square feet)[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '((\d{1,3}(,\d{3})+|\d{3,5})(\.\d+)?) ?sf[^\pL\pN_]', 1)[1],
            regexp_extract_all(padded, '((\d{1,3}(,\d{3})+|\d{3,5})(\.\d+)?) ?square[ -]foot[^\pL\pN_]', 1)[1]
        ), ',', '')::DOUBLE AS grouped
    FROM texts
)
SELECT record_id, 'sqft' AS target, least(greatest(round_even(established, 0), 150), 25000) AS stated_value,
    0.95e0 AS confidence, least(greatest(round_even(grouped, 0), 150), 25000) AS grouped_value
FROM found
WHERE established IS NOT NULL
