-- streaming_user_set_upsert
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies,
       CAST(count(DISTINCT movie_id) AS INTEGER) AS n_movies, max(started_at) AS last_started_at
FROM views WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id
