-- supplier_part_line_product
WITH a AS (
    SELECT l_suppkey AS s, l_partkey AS p, CAST(trunc(sum(l_quantity)) AS BIGINT) AS v FROM lineitem GROUP BY 1, 2
),
b AS (SELECT l_partkey AS p, l_linenumber AS n, count(*) AS c FROM lineitem GROUP BY 1, 2)
SELECT s AS supplier_id, n AS line_number, CAST(sum(v * c) AS BIGINT) AS value
FROM a JOIN b USING (p) GROUP BY s, n
