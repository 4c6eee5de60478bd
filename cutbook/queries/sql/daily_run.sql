-- uses: delivered.pending, stored, steps, merged
SELECT
    transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    _source_file, valid_from, valid_from AS last_updated_at
FROM merged
WHERE valid_to IS NULL
