-- uses: staged
SELECT
    _batch_id, transaction_id,
    count(*) AS row_count,
    count(DISTINCT c.row_hash) AS value_count,
    kept._row_index AS kept_row_index,
    coalesce(sum(c.amount) FILTER (c._row_index <> kept._row_index), 0)::DECIMAL(28, 2)
        AS dropped_amount
FROM cleaned c
JOIN staged kept USING (_batch_id, transaction_id)
WHERE c.id_cliente IS NOT NULL
GROUP BY _batch_id, transaction_id, kept._row_index
HAVING count(*) > 1
