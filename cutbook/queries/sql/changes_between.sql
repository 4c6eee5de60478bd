WITH instants (side, instant) AS (
    VALUES
        ('old', TIMESTAMPTZ '2025-02-10 12:00:00+00'),
        ('new', TIMESTAMPTZ '2025-02-17 12:00:00+00')
),
states AS (
    SELECT DISTINCT ON (side, transaction_id) *
    FROM instants
    JOIN snapshot_transactions ON valid_from <= instant AND coalesce(valid_to, 'infinity') > instant
    ORDER BY valid_from DESC, version_id DESC
)
SELECT
    transaction_id,
    coalesce(n.id_cliente, o.id_cliente) AS id_cliente,
    CASE WHEN o.row_hash IS NULL THEN 'new' WHEN n.row_hash IS NULL THEN 'deleted'
        ELSE 'corrected' END AS outcome,
    o.version_id AS old_version_id, n.version_id AS new_version_id,
    o.amount AS old_amount, n.amount AS new_amount
FROM (SELECT * FROM states WHERE side = 'old') o
FULL JOIN (SELECT * FROM states WHERE side = 'new') n USING (transaction_id)
WHERE o.row_hash IS DISTINCT FROM n.row_hash
