-- streaming_daily_top_movies
WITH t AS (
    SELECT DISTINCT CAST(started_at AS DATE) AS day, movie_id, user_id FROM views
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
c AS (SELECT day, movie_id, count(*) AS viewers FROM t GROUP BY day, movie_id)
SELECT day, CAST(rank AS INTEGER) AS rank, movie_id, viewers FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY viewers DESC, movie_id) AS rank FROM c
) WHERE rank <= 10
