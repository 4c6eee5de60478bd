-- uses: chain
SELECT
    version_id, transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    _source_file, _batch_id, valid_from, valid_to,
    false AS is_deleted, if(starts_new, 'new', 'corrected') AS event_type
FROM chain
UNION ALL
SELECT
    version_id, transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    f.filename, f.batch_id, valid_to, next_from, true, 'deleted'
FROM chain
LEFT JOIN processed_files f ON f.processed_at <= valid_to
WHERE ends_deleted
QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY processed_at DESC, filename DESC) = 1
