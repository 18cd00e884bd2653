-- streaming_minhash_signatures
WITH members AS (
    SELECT DISTINCT user_id AS id, movie_id AS item FROM views WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
sig AS (
    SELECT id, i, min(((3 * item + 13 * i) % 100 + 100) % 100) AS h
    FROM members, range(20) AS t(i) GROUP BY id, i
)
SELECT id AS user_id, list(h ORDER BY i) AS signature FROM sig GROUP BY id
