-- customer_part_ratings
SELECT o.o_custkey AS customer_id, l.l_partkey AS part_id,
       CAST(ceil(avg(l.l_quantity) / 10) AS DOUBLE) AS rating, count(*) AS lines
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey GROUP BY 1, 2
