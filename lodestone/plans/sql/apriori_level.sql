-- apriori_level
WITH parsed AS (
    SELECT basket_id, store_id, closed_at, line,
           list_filter(list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: t <> '') AS toks
    FROM basket_lines
),
checked AS (
    SELECT *,
           CASE WHEN line IS NULL THEN 'null'
                WHEN len(toks) = 0 THEN 'empty'
                WHEN len(list_filter(toks, lambda t: NOT (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))) > 0 THEN 'junk'
           END AS reason
    FROM parsed
),
baskets AS (
    SELECT basket_id, any_value(store_id) AS store_id, any_value(closed_at) AS closed_at,
           list_sort(list_distinct(list_transform(any_value(toks), lambda t: CAST(t AS BIGINT)))) AS items
    FROM checked WHERE reason IS NULL
    GROUP BY basket_id
),
bi AS (
    SELECT basket_id, unnest(items) AS item FROM baskets
),
mc AS (SELECT greatest(1, CAST(ceil(CAST(0.01 AS DOUBLE) * count(*)) AS BIGINT)) AS m FROM baskets),
f1 AS (SELECT item FROM bi GROUP BY item HAVING count(*) >= (SELECT m FROM mc)),
e AS (SELECT * FROM bi WHERE item IN (SELECT item FROM f1))
SELECT [a.item, b.item, c.item] AS itemset, count(*) AS support
FROM e a JOIN e b ON a.basket_id = b.basket_id AND a.item < b.item
JOIN e c ON c.basket_id = a.basket_id AND b.item < c.item
GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc)
