-- uses: staged
SELECT
    batch_id AS _batch_id,
    row_number() OVER (ORDER BY processed_at, filename) AS step,
    processed_at AS step_time
FROM processed_files
WHERE processed_at > ALL (SELECT valid_from FROM snapshot_transactions)
    AND batch_id IN (SELECT _batch_id FROM staged)
