SELECT cluster_id, coalesce(string_agg(term, ' ' ORDER BY term_rank), '') AS top_terms, dominant_type,
    CASE
        WHEN regexp_matches(top_terms, 'promotions|specifications|discretion|change at') THEN 'Builder / Template Copy'
        WHEN regexp_matches(top_terms, 'construction|custom|plan|build') THEN 'New Construction / Planned Homes'
        WHEN regexp_matches(top_terms, 'acre|lot|land|parcel|mountain') THEN 'Land / Acreage'
        WHEN regexp_matches(top_terms, 'rent|tenant|lease|unit|apartment|income') THEN 'Investment / Income Property'
        WHEN regexp_matches(top_terms, 'historic|colonial|victorian|charming|character') THEN 'Historic / Character Homes'
        WHEN regexp_matches(top_terms, 'granite|quartz|suite|views|luxury') THEN 'Upscale Finishes / Premium Homes'
        WHEN dominant_type IN ('land', 'farm') THEN 'Land / Acreage'
        WHEN dominant_type IN ('multi_family', 'apartment', 'duplex_triplex') THEN 'Multi-Unit / Income Listings'
        WHEN dominant_type IN ('condos', 'townhomes', 'coop', 'condop') THEN 'Attached / Urban Homes'
        ELSE 'Everyday Residential Listings'
    END AS cluster_label
FROM ${cluster_main_types} LEFT JOIN ${cluster_top_terms} USING (cluster_id)
GROUP BY cluster_id, dominant_type
