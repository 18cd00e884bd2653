-- duplicate_documents
WITH wc AS (
    SELECT doc_id, word_id, CAST(sum(count) AS BIGINT) AS count
    FROM word_counts GROUP BY doc_id, word_id HAVING sum(count) > 0
),
bags AS (SELECT doc_id, list(struct_pack(w := word_id, c := count) ORDER BY word_id) AS bag FROM wc GROUP BY doc_id),
groups AS (SELECT bag, min(doc_id) AS group_id, count(*) AS group_size FROM bags GROUP BY bag HAVING count(*) >= 2)
SELECT b.doc_id, g.group_id, g.group_size FROM bags b JOIN groups g USING (bag)
