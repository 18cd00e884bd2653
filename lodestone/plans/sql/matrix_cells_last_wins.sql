-- matrix_cells_last_wins
SELECT matrix, row_id, col_id, value, entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY matrix, row_id, col_id ORDER BY written_at DESC, entry_id DESC) AS rn
    FROM matrix_cells WHERE value IS NOT NULL AND matrix IN ('A', 'B')
) WHERE rn = 1
