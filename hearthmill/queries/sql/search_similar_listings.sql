WITH scores AS (
    SELECT request_id, record_id, sum(weight * request_weight) AS similarity
    FROM ${request_weights} JOIN ${word_tfidf_weights} USING (term)
    GROUP BY ALL
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, record_id))::INT AS match_rank,
    record_id, state, type, list_price, similarity
FROM scores JOIN listings USING (record_id) JOIN (SELECT request_id, top_k FROM search_requests) USING (request_id)
QUALIFY match_rank <= coalesce(top_k, 5)
