-- matrix_product_job
WITH clean AS (
    SELECT matrix, row_id, col_id, CAST(sum(value) AS BIGINT) AS value, count(*) AS entries
    FROM (
        SELECT DISTINCT entry_id, matrix, row_id, col_id, value
        FROM matrix_cells
        WHERE value IS NOT NULL AND matrix IN ('A', 'B')
    )
    GROUP BY matrix, row_id, col_id
),
partials AS (
    SELECT a.row_id, a.col_id AS inner_id, b.col_id, a.value * b.value AS product
    FROM clean a JOIN clean b ON a.matrix = 'A' AND b.matrix = 'B' AND a.col_id = b.row_id
),
product AS (
    SELECT row_id, col_id, CAST(sum(product) AS BIGINT) AS value FROM partials GROUP BY row_id, col_id
)
SELECT row_id, col_id, value FROM product
