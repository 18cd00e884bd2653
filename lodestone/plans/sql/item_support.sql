-- item_support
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
)
SELECT item AS item_id, count(*) AS baskets, count(*) / (SELECT count(*) FROM baskets) AS share FROM bi GROUP BY item
