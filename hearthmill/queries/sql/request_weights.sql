-- The TF-IDF weights of each search request's anchor or text.
WITH vocabulary AS ${search_vocabulary},
documents AS (
    SELECT request_id AS record_id, if(r.record_id IS NULL, lower(query_text), text_clean) AS text_clean
    FROM search_requests r LEFT JOIN ${search_corpus} c ON r.record_id = c.record_id
)
SELECT record_id AS request_id, term, weight AS request_weight FROM ${document_weights}
