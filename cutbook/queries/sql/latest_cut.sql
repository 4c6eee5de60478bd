-- uses: movements.last_cut
SELECT
    transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    _source_file, _batch_id, _loaded_at, row_hash
FROM movements
