-- uses: delivered.resent, staged
WITH loaded AS (SELECT * FROM staged WHERE _batch_id LIKE 'loaded:%'),
resent AS (
    SELECT * FROM staged
    WHERE _batch_id LIKE 'now:%' AND _source_file IN (SELECT _source_file FROM loaded)
)
SELECT
    _source_file AS filename,
    transaction_id,
    coalesce(n.id_cliente, o.id_cliente) AS id_cliente,
    CASE WHEN o.row_hash IS NULL THEN 'new' WHEN n.row_hash IS NULL THEN 'deleted'
        ELSE 'corrected' END AS outcome,
    o.amount AS old_amount,
    n.amount AS new_amount
FROM loaded o
FULL JOIN resent n USING (_source_file, transaction_id)
WHERE o.row_hash IS DISTINCT FROM n.row_hash
