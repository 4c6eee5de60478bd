SELECT
    version_id, transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    valid_from, valid_from AS last_updated_at
FROM snapshot_transactions
WHERE valid_to IS NULL
