SELECT
    filename, batch_id,
    CASE
        WHEN count(_loaded_at) = 0 THEN 'no_raw_rows'
        WHEN count(processed_at) = 0 THEN 'not_in_ledger'
        ELSE 'matched'
    END AS status,
    count(_loaded_at) AS raw_rows,
    max(processed_at) AS processed_at,
    max(_loaded_at) AS loaded_at,
    count(*) OVER (PARTITION BY filename) AS file_loads
FROM (
    SELECT * FROM processed_files
    UNION ALL BY NAME
    SELECT _source_file AS filename, _batch_id AS batch_id, _loaded_at FROM raw_transactions
)
GROUP BY filename, batch_id
