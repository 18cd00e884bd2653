-- document_word_counts_from_text
SELECT doc_id, term, CAST(count(*) AS DOUBLE) AS tf FROM (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM documents WHERE text IS NOT NULL
) GROUP BY doc_id, term
