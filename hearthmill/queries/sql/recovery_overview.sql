WITH features AS ${archived_features}, models AS ${price_model_metrics}, profiles AS ${cluster_profiles}
SELECT mode, sum(missing_before)::BIGINT AS missing_before, sum(regex_imputed)::BIGINT AS regex_imputed,
    sum(hybrid_model_imputed)::BIGINT AS hybrid_model_imputed, avg(tolerance_accuracy) AS avg_accuracy,
    max(target) FILTER (is_strongest) AS strongest_target, max(target) FILTER (is_weakest) AS weakest_target,
    (SELECT count(*) FROM features) AS listing_count,
    (SELECT count(DISTINCT state) FROM features) AS state_count,
    (SELECT avg(is_quality_filtered_text::INT) FROM features) AS good_text_share,
    (SELECT model FROM models WHERE is_best) AS best_price_model,
    (SELECT r2 FROM models WHERE is_best) AS best_price_r2,
    (SELECT cluster_id FROM profiles WHERE price_rank = 1) AS dearest_cluster,
    (SELECT cluster_id FROM profiles WHERE size_rank = 1) AS largest_cluster
FROM ${target_scorecard}
GROUP BY mode
