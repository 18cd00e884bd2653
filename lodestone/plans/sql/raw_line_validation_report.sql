-- raw_line_validation_report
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
toks AS (
    SELECT line_no, line, list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS tok FROM user_set_lines
),
parsed_u AS (
    SELECT line_no, line, tok[1] AS tag, list_filter(tok[2:], lambda t: t <> '') AS rest FROM toks
),
checked_u AS (
    SELECT *,
           CASE WHEN line IS NULL OR NOT regexp_full_match(coalesce(tag, ''), '[Uu][0-9]+')
                     OR TRY_CAST(substr(tag, 2) AS BIGINT) IS NULL THEN 'bad_tag'
                WHEN len(list_filter(rest, lambda t: NOT (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))) > 0 THEN 'junk'
           END AS reason
    FROM parsed_u
),
members AS (
    SELECT DISTINCT CAST(substr(tag, 2) AS BIGINT) AS id, CAST(m AS BIGINT) AS item
    FROM (SELECT tag, unnest(rest) AS m FROM checked_u WHERE reason IS NULL)
),
report AS (
    SELECT 'basket_lines' AS table_name, reason, count(*) AS rows FROM checked WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'basket_lines', 'repeat', count(*) - count(DISTINCT basket_id) FROM basket_lines
    UNION ALL
    SELECT 'user_set_lines', reason, count(*) FROM (
        SELECT CASE WHEN reason IS NULL AND len(rest) = 0 THEN 'no_movies' ELSE reason END AS reason FROM checked_u
    ) WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'user_set_lines', 'repeat', count(*) - count(DISTINCT line) FROM user_set_lines
)
SELECT table_name, reason, CAST(rows AS BIGINT) AS rows FROM report WHERE rows > 0
