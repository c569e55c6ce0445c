WITH texts AS (
    SELECT record_id, text_clean, coalesce(
        regexp_extract_all(text_clean, 'built in (\d{4})([^\pL\pN_]|$)', 1)[1],
        regexp_extract_all(text_clean, 'built (\d{4})([^\pL\pN_]|$)', 1)[1],
        regexp_extract_all(text_clean, 'constructed in (\d{4})([^\pL\pN_]|$)', 1)[1],
        regexp_extract_all(text_clean, 'year built[: ]+(\d{4})([^\pL\pN_]|$)', 1)[1],
        regexp_extract_all(text_clean, '(\d{4}) craftsman-style home', 1)[1],
        regexp_extract_all(text_clean, '(\d{4}) craftsman home', 1)[1])::INT AS direct
    FROM ${normalize_listing_text}
),
pieces AS (
    SELECT record_id, piece, (sum(length(piece)) OVER (PARTITION BY record_id ORDER BY place))::INT AS piece_end
    FROM (
        SELECT record_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT record_id, regexp_extract_all(text_clean, '[\pL\pN_]+|[^\pL\pN_]+') AS parts FROM texts WHERE direct IS NULL)
    )
),
mentions AS (
    SELECT record_id, TRY_CAST(piece AS INT) AS mentioned, text_clean[greatest(piece_end - 48, 1):piece_end + 45] AS context,
        50
        + 30 * regexp_matches(
            context, 'built|constructed|craftsman-style home|new construction|brand new|house is framed|finish|completion')::INT
        - 35 * regexp_matches(
            context, 'roof|hvac|water heater|furnace|a/c|ac |installed|updated|remodeled|renovated|new carpet|new ac')::INT
        + 15 * (mentioned >= 2020 AND contains(text_clean, 'new construction'))::INT AS score
    FROM pieces JOIN texts USING (record_id)
    WHERE regexp_full_match(piece, '1[89]\d\d|20[0-3]\d')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY score DESC, mentioned DESC) = 1
)
SELECT record_id, 'year_built' AS target, least(greatest(coalesce(direct, mentioned), 1700), 2035)::DOUBLE AS stated_value,
    CASE WHEN direct IS NOT NULL THEN 0.96e0 WHEN score < 75 THEN 0.82e0 ELSE 0.93e0 END AS confidence
FROM texts LEFT JOIN mentions USING (record_id)
WHERE direct IS NOT NULL OR score >= 55
