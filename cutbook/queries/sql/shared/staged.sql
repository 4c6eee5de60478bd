-- uses: cleaned
SELECT *
FROM cleaned
WHERE id_cliente IS NOT NULL
QUALIFY _row_index = max(_row_index) OVER (PARTITION BY _batch_id, transaction_id)
