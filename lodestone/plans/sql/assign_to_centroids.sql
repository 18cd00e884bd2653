-- assign_to_centroids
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
),
seeds AS (
    SELECT CAST(row_number() OVER (ORDER BY md5('1' || CAST(doc_id AS VARCHAR)), doc_id) - 1 AS INTEGER) AS cluster_id, doc_id
    FROM (SELECT DISTINCT doc_id FROM unit)
    ORDER BY md5('1' || CAST(doc_id AS VARCHAR)), doc_id
    LIMIT 10
),
cent AS (
    SELECT s.cluster_id, u.word_id, u.weight FROM seeds s JOIN unit u USING (doc_id)
),
norms AS (
    SELECT cluster_id, sqrt(sum(weight * weight)) AS norm FROM cent GROUP BY cluster_id
),
dots AS (
    SELECT u.doc_id, c.cluster_id, sum(u.weight * c.weight) AS dot
    FROM unit u JOIN cent c USING (word_id) GROUP BY u.doc_id, c.cluster_id
),
dist AS (
    SELECT d.doc_id, s.cluster_id,
           coalesce(round(1 - dots.dot / n.norm, 12), 1.0) AS distance
    FROM (SELECT DISTINCT doc_id FROM unit) d CROSS JOIN seeds s
    LEFT JOIN dots ON dots.doc_id = d.doc_id AND dots.cluster_id = s.cluster_id
    LEFT JOIN norms n ON n.cluster_id = s.cluster_id
),
assigned AS (
    SELECT doc_id, cluster_id, distance FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY distance, cluster_id) AS rn FROM dist
    ) WHERE rn = 1
),
updated AS (
    SELECT a.cluster_id, u.word_id, sum(u.weight) / any_value(sz.n) AS weight
    FROM assigned a JOIN unit u USING (doc_id)
    JOIN (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY cluster_id) sz USING (cluster_id)
    GROUP BY a.cluster_id, u.word_id
    UNION ALL
    SELECT c.cluster_id, c.word_id, c.weight FROM cent c
    WHERE c.cluster_id NOT IN (SELECT cluster_id FROM assigned)
)
SELECT doc_id, cluster_id, distance FROM assigned
