SELECT DISTINCT ON (transaction_id)
    transaction_id, version_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    valid_from, valid_to
FROM snapshot_transactions
WHERE valid_from <= TIMESTAMPTZ '2025-02-10 12:00:00+00'
    AND coalesce(valid_to, 'infinity') > TIMESTAMPTZ '2025-02-10 12:00:00+00'
ORDER BY valid_from DESC, version_id DESC
