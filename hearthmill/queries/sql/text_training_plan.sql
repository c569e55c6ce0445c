WITH known AS (
    SELECT target,
        CASE
            WHEN kind IN ('single_family', 'mobile', 'farm') THEN 'detached'
            WHEN kind IN ('townhomes', 'condos', 'coop', 'condop') THEN 'attached'
            WHEN kind IN ('multi_family', 'duplex_triplex', 'apartment') THEN 'multi_unit'
            WHEN kind = 'land' THEN 'land' WHEN kind IN ('', 'missing') THEN 'unknown' ELSE 'other'
        END AS family,
        length(text_clean) >= 30 AND family NOT IN ('land', 'unknown') AS is_informative
    FROM (
        SELECT *, lower(regexp_replace(coalesce(type, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS kind
        FROM listings JOIN (SELECT record_id, text_clean FROM ${normalize_listing_text}) USING (record_id)
    ) UNPIVOT (value FOR target IN (beds, baths, sqft, garage, stories, year_built))
)
SELECT target, family, count(*) AS known_rows,
    count(*) FILTER (is_informative OR target NOT IN (SELECT target FROM known WHERE is_informative)) AS training_rows,
    target IN ('baths', 'sqft', 'year_built') AND family IN ('detached', 'attached', 'multi_unit')
        AND count(*) FILTER (is_informative OR target NOT IN (SELECT target FROM known WHERE is_informative)) >= 900
        AS has_family_model
FROM known
GROUP BY target, family
