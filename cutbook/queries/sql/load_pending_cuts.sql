-- uses: delivered.pending
-- Without _batch_id, which is random.
SELECT
    _source_file, _row_index,
    id_cliente, date, product, amount, description, fund, type, commercial_name,
    _loaded_at, strftime(timezone('UTC', _loaded_at), '%Y_%m') AS _load_month
FROM delivered
