WITH listings AS ${clean_raw_listings},
counted AS (SELECT * FROM listings JOIN ${text_counters} USING (record_id))
SELECT state, quality_label, count(*) AS listing_count,
    count(*) FILTER (is_quality_filtered_text) AS quality_filtered_count,
    avg(quality_score) AS avg_quality_score, avg(list_price) AS avg_list_price
FROM ${scored_texts}
GROUP BY ALL
