SELECT cluster_id, count(*) AS row_count, avg(list_price) AS avg_price, avg(quality_score) AS avg_quality, dominant_type,
    avg(cluster_x) AS cluster_x, avg(cluster_y) AS cluster_y, avg(cluster_z) AS cluster_z,
    (row_number() OVER (ORDER BY avg_price DESC NULLS LAST, cluster_id))::INT AS price_rank,
    (row_number() OVER (ORDER BY row_count DESC, cluster_id))::INT AS size_rank
FROM ${archived_features} JOIN ${cluster_main_types} USING (cluster_id)
GROUP BY cluster_id, dominant_type
