-- movie_cooccurrence
WITH w AS (SELECT DISTINCT user_id, movie_id FROM views WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS users
FROM w a JOIN w b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
