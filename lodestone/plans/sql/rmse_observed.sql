-- rmse_observed
WITH current AS (
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
)
SELECT count(*) AS cells, sqrt(avg(power(rating - 2, 2))) AS rmse FROM current
