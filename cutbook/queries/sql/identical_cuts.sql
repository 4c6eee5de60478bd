-- uses: cut_rows
SELECT
    _batch_id, cut_no::INTEGER AS cut_no, staged_rows,
    nullif(first(_batch_id) OVER (PARTITION BY content ORDER BY cut_no), _batch_id)
        AS same_as_batch_id
FROM (
    SELECT
        _batch_id, cut_no, staged_rows,
        string_agg(transaction_id || row_hash ORDER BY transaction_id) AS content
    FROM cut_rows
    GROUP BY ALL
)
