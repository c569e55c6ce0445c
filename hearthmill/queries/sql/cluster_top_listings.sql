SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY list_price DESC NULLS LAST, record_id))::INT AS price_rank,
    'Cluster ' || cluster_id || ': ' || cluster_label AS cluster_name, record_id, state, type, list_price, quality_score
FROM ${archived_features} JOIN ${cluster_labels} USING (cluster_id)
QUALIFY price_rank <= 5
