-- rating_gram_matrix
WITH current AS (
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) AS value, count(*) AS co_raters
FROM current a JOIN current b USING (user_id) GROUP BY a.movie_id, b.movie_id
