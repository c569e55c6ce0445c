SELECT record_id, state, type, list_price, text
FROM listings
WHERE record_id IN (
    SELECT record_id FROM ${segment_members} WHERE state = 'All' AND type = 'All' AND list_price >= term_threshold)
ORDER BY record_id
LIMIT 25
