-- Each archived cluster's most frequent property type.
SELECT cluster_id, coalesce(first(type ORDER BY type IS NULL, members DESC, type), 'missing') AS dominant_type
FROM (SELECT cluster_id, type, count(*) AS members FROM archived_listings WHERE cluster_id IS NOT NULL GROUP BY ALL)
GROUP BY cluster_id
