SELECT * FROM (
    SELECT request_id, record_id, query_text,
        CASE
            WHEN record_id IS NULL AND query_text IS NULL THEN 'neither_anchor_nor_text'
            WHEN record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM ${search_corpus}) THEN 'anchor_outside_corpus'
            WHEN request_id NOT IN (SELECT request_id FROM ${request_weights}) THEN 'no_known_term'
            WHEN top_k < 1 THEN 'no_match_wanted'
        END AS reason
    FROM search_requests
)
WHERE reason IS NOT NULL
