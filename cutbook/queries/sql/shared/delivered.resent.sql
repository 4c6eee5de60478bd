-- uses: landed, file_columns
-- Each landing file that the ledger knows, as it is now and as it was loaded.
SELECT * REPLACE ('now:' || _source_file AS _batch_id)
FROM landed
WHERE _source_file IN (SELECT filename FROM processed_files)
UNION ALL BY NAME
SELECT r.* REPLACE ('loaded:' || f.filename AS _batch_id, f.filename AS _source_file)
FROM raw_transactions r
JOIN processed_files f ON f.batch_id = r._batch_id
WHERE f.filename IN (SELECT filename FROM file_columns)
