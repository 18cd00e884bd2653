-- document_frequency
WITH wc AS (
    SELECT doc_id, word_id, CAST(sum(count) AS BIGINT) AS count
    FROM word_counts GROUP BY doc_id, word_id HAVING sum(count) > 0
),
idf AS (
    SELECT word_id, count(*) AS df,
           log2(((SELECT count(DISTINCT doc_id) FROM wc) + 1.0) / (count(*) + 1.0)) AS idf
    FROM wc GROUP BY word_id
),
tfidf AS (
    SELECT wc.doc_id, wc.word_id, wc.count * idf.idf AS weight
    FROM wc JOIN idf USING (word_id) WHERE wc.count * idf.idf <> 0
),
unit AS (
    SELECT doc_id, word_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS weight FROM tfidf
)
SELECT word_id, df, idf FROM idf
