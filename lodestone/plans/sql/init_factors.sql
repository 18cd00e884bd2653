-- init_factors
WITH current AS (
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
)
SELECT 'user' AS side, user_id AS id, [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS features FROM (SELECT DISTINCT user_id FROM current)
UNION ALL
SELECT 'movie', movie_id, list_transform(range(4), lambda p: 1 + ((movie_id * (p + 1)) % 11) / 10.0)::DOUBLE[]
FROM (SELECT DISTINCT movie_id FROM current)
