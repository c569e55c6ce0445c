-- The vocabulary of a relation "documents" (record_id, text_clean, min_docs).
SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_count,
    ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
FROM ${term_occurrences}
GROUP BY term
HAVING count(*) >= (SELECT max(min_docs) FROM documents)
ORDER BY term_count DESC, term
LIMIT 12000
