-- movie_similarity_from_ratings
WITH current AS (
    SELECT user_id, movie_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
),
norms AS (
    SELECT movie_id, sum(rating * rating) AS sq FROM current GROUP BY movie_id
),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) AS value, count(*) AS co_raters
    FROM current a JOIN current b USING (user_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
),
scored AS (
    SELECT p.movie_a, p.movie_b, p.value / sqrt(na.sq * nb.sq) AS cosine, p.co_raters
    FROM pairs p JOIN norms na ON na.movie_id = p.movie_a JOIN norms nb ON nb.movie_id = p.movie_b
)
SELECT movie_a, movie_b, cosine, co_raters, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_a ORDER BY cosine DESC, movie_b ASC) AS rank FROM scored
) WHERE rank <= 10
