-- similar_customers_by_parts
WITH members AS (
    SELECT DISTINCT o.o_custkey AS id, l.l_partkey AS item
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
    WHERE l.l_partkey IS NOT NULL AND o.o_custkey IS NOT NULL
),
sizes AS (SELECT id, count(*) AS n FROM members GROUP BY id),
sig AS (
    SELECT id, i, min(((3 * item + 13 * i) % 100 + 100) % 100) AS h
    FROM members, range(20) AS t(i) GROUP BY id, i
),
buckets AS (SELECT id, i // 4 AS band, list(h ORDER BY i) AS bucket FROM sig GROUP BY id, i // 4),
cands AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM buckets a JOIN buckets b
    ON a.band = b.band AND a.bucket = b.bucket AND a.id < b.id
),
common AS (
    SELECT c.a, c.b, count(mb.item) AS common FROM cands c
    JOIN members ma ON ma.id = c.a
    LEFT JOIN members mb ON mb.id = c.b AND mb.item = ma.item
    GROUP BY c.a, c.b
),
scored AS (
    SELECT c.a, c.b, c.common / (na.n + nb.n - c.common) AS jaccard
    FROM common c JOIN sizes na ON na.id = c.a JOIN sizes nb ON nb.id = c.b
),
both_ways AS (
    SELECT a AS id, b AS nb, jaccard FROM scored UNION ALL SELECT b AS id, a AS nb, jaccard FROM scored
)
SELECT id AS customer_id, CAST(rank AS INTEGER) AS rank, nb AS neighbor_id, jaccard FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, nb) AS rank FROM both_ways
) WHERE rank <= 5
