WITH documents AS (
    SELECT record_id, text_clean, 5 AS min_docs, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS members
    FROM ${archived_features}
    WHERE cluster_id IS NOT NULL
),
vocabulary AS ${document_vocabulary},
heaviest AS (
    SELECT cluster_id, term, sum(weight) / members AS mean_weight,
        row_number() OVER (PARTITION BY cluster_id ORDER BY round(mean_weight, 9) DESC, term) AS weight_rank
    FROM ${document_weights} JOIN documents USING (record_id)
    GROUP BY cluster_id, term, members
)
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY weight_rank))::INT AS term_rank, term, mean_weight
FROM heaviest
WHERE weight_rank <= 80 AND length(term) > 2
    AND term NOT IN ('and', 'the', 'with', 'for', 'this', 'your', 'home', 'room', 'living', 'property')
QUALIFY term_rank <= 8
