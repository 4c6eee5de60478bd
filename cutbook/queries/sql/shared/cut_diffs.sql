-- uses: cut_rows
-- Every cut against the one before it.
SELECT
    c._batch_id, c.cut_no, c.cut_time, c.cut_file,
    coalesce(n.transaction_id, o.transaction_id) AS transaction_id,
    coalesce(n.id_cliente, o.id_cliente) AS id_cliente,
    coalesce(n.type, o.type) AS type,
    CASE
        WHEN o.row_hash IS NULL THEN 'new'
        WHEN n.row_hash IS NULL THEN 'deleted'
        WHEN o.row_hash <> n.row_hash THEN 'corrected'
        ELSE 'unchanged'
    END AS outcome,
    o.amount AS old_amount, n.amount AS new_amount,
    o.row_hash AS old_row_hash, n.row_hash AS new_row_hash
FROM cut_rows n
FULL JOIN cut_rows o ON o.transaction_id = n.transaction_id AND o.cut_no + 1 = n.cut_no
JOIN cuts c ON c.cut_no = coalesce(n.cut_no, o.cut_no + 1)
