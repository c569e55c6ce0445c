-- Unit-length TF-IDF weights of a relation "documents" under a relation "vocabulary".
SELECT record_id, term, occurrences,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY record_id)) AS weight
FROM ${term_occurrences} JOIN vocabulary USING (term)
