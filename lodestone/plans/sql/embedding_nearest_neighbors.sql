-- embedding_nearest_neighbors
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
u AS (SELECT vec_id, list_transform(e, lambda x: x / sqrt(list_dot_product(e, e))) AS e FROM v),
p AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, round(list_dot_product(a.e, b.e), 12) AS cosine
    FROM u a JOIN u b ON a.vec_id <> b.vec_id
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id) AS rank FROM p
) WHERE rank <= 5
