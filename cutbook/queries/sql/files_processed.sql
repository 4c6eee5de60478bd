SELECT
    filename, batch_id, processed_at,
    (SELECT count(*) FROM raw_transactions WHERE _batch_id = batch_id) AS row_count
FROM processed_files
