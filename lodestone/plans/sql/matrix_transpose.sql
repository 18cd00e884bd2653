-- matrix_transpose
WITH clean AS (
    SELECT matrix, row_id, col_id, CAST(sum(value) AS BIGINT) AS value, count(*) AS entries
    FROM (
        SELECT DISTINCT entry_id, matrix, row_id, col_id, value
        FROM matrix_cells
        WHERE value IS NOT NULL AND matrix IN ('A', 'B')
    )
    GROUP BY matrix, row_id, col_id
)
SELECT matrix, col_id AS row_id, row_id AS col_id, value FROM clean
