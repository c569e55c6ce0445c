-- How often each word and word pair occurs in each row of a relation "documents" (record_id, text_clean).
SELECT record_id, term, count(*)::INT AS occurrences
FROM (
    SELECT record_id, unnest(tokens || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(tokens, tokens[2:], true)]) AS term
    FROM (SELECT record_id, regexp_extract_all(text_clean, '[\pL\pN_]{2,}') AS tokens FROM documents)
)
GROUP BY record_id, term
