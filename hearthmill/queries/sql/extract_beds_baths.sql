WITH texts AS (SELECT record_id, ' ' || text_clean || ' ' AS padded FROM ${normalize_listing_text}),
found AS (
    SELECT record_id, 'beds' AS target, 1e0 AS step, coalesce(
        regexp_extract_all(padded, '(\d+(\.\d+)?) ?(bed|beds|bedroom|bedrooms)[^\pL\pN_]', 1)[1],
        regexp_extract_all(padded, '[^\pL\pN_](\d+(\.\d+)?) ?br[^\pL\pN_]', 1)[1],
        regexp_extract_all(padded, '[^\pL\pN_](\d+(\.\d+)?) ?bd[^\pL\pN_]', 1)[1],
        regexp_extract_all(padded, '[^\pL\pN_](\d+(\.\d+)?) ?bdrm[^\pL\pN_]', 1)[1])::DOUBLE AS number
    FROM texts
    UNION ALL
    SELECT record_id, 'baths', 0.5e0, coalesce(
        regexp_extract_all(padded, '(\d+(\.\d+)?) ?(bath|baths|bathroom|bathrooms)[^\pL\pN_]', 1)[1],
        regexp_extract_all(padded, '[^\pL\pN_](\d+(\.\d+)?) ?ba[^\pL\pN_]', 1)[1],
        regexp_extract_all(padded, '(\d+(\.\d+)?) ?(full ?)?bath', 1)[1])::DOUBLE
    FROM texts
)
SELECT record_id, target, least(round_even(number / step, 0) * step, 20) AS stated_value, 0.95e0 AS confidence
FROM found
WHERE number IS NOT NULL
