-- factor_gram
WITH current AS (
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
    ) WHERE rn = 1
),
v AS (
    SELECT movie_id, p, 1 + ((movie_id * (p + 1)) % 11) / 10.0 AS x
    FROM (SELECT DISTINCT movie_id FROM current), range(4) AS t(p)
)
SELECT CAST(a.p AS INTEGER) AS p, CAST(b.p AS INTEGER) AS q,
       sum(a.x * b.x) + CASE WHEN a.p = b.p THEN 0.01 * count(*) ELSE 0 END AS value
FROM v a JOIN v b USING (movie_id) GROUP BY a.p, b.p
