-- uses: chain
SELECT *
FROM (
    SELECT
        v.version_id,
        unnest(['amount', 'description', 'commercial_name']) AS column_name,
        v.transaction_id, v._source_file, v.valid_from AS corrected_at,
        unnest([p.amount::VARCHAR, p.description, p.commercial_name]) AS old_value,
        unnest([v.amount::VARCHAR, v.description, v.commercial_name]) AS new_value
    FROM chain v
    JOIN chain p ON p.transaction_id = v.transaction_id AND p.n = v.n - 1
    WHERE NOT v.starts_new
)
WHERE old_value IS DISTINCT FROM new_value
