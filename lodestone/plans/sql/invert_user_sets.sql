-- invert_user_sets
WITH toks AS (
    SELECT line_no, line, list_transform(string_split(line, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS tok FROM user_set_lines
),
parsed AS (
    SELECT line_no, line, tok[1] AS tag, list_filter(tok[2:], lambda t: t <> '') AS rest FROM toks
),
checked AS (
    SELECT *,
           CASE WHEN line IS NULL OR NOT regexp_full_match(coalesce(tag, ''), '[Uu][0-9]+')
                     OR TRY_CAST(substr(tag, 2) AS BIGINT) IS NULL THEN 'bad_tag'
                WHEN len(list_filter(rest, lambda t: NOT (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))) > 0 THEN 'junk'
           END AS reason
    FROM parsed
),
members AS (
    SELECT DISTINCT CAST(substr(tag, 2) AS BIGINT) AS id, CAST(m AS BIGINT) AS item
    FROM (SELECT tag, unnest(rest) AS m FROM checked WHERE reason IS NULL)
)
SELECT item AS movie_id, list_sort(list(id)) AS users, CAST(count(*) AS INTEGER) AS n_users FROM members GROUP BY item
