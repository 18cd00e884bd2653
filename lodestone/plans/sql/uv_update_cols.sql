-- uv_update_cols
WITH current AS (
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
),
u AS (SELECT user_id, avg(rating) - 1 AS u1 FROM current GROUP BY user_id),
j AS (SELECT c.movie_id, c.rating, u.u1 FROM current c JOIN u USING (user_id)),
v AS (
    SELECT movie_id,
           CASE WHEN sum(u1 * u1) <> 0 THEN sum(u1 * (rating - 1)) / sum(u1 * u1) ELSE 1.0 END AS v1,
           sum(rating) AS sr, sum(u1) AS su, count(*) AS n
    FROM j GROUP BY movie_id
)
SELECT movie_id, [v1, (sr - v1 * su) / n]::DOUBLE[] AS features FROM v
