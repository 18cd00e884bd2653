-- folded_word_counts
WITH v AS (
    SELECT word_id, lower(nfc_normalize(regexp_replace(word, '^\s+|\s+$', '', 'g'))) AS word FROM vocabulary
)
SELECT c.doc_id, v.word, CAST(sum(c.count) AS BIGINT) AS count
FROM word_counts c JOIN v USING (word_id) WHERE v.word IS NOT NULL
GROUP BY c.doc_id, v.word HAVING sum(c.count) <> 0
