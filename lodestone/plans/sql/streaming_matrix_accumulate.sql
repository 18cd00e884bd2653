-- streaming_matrix_accumulate
SELECT matrix, row_id, col_id, CAST(sum(value) AS BIGINT) AS value FROM (
    SELECT DISTINCT entry_id, matrix, row_id, col_id, value FROM matrix_cells WHERE value IS NOT NULL
) GROUP BY matrix, row_id, col_id
