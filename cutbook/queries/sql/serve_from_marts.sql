-- uses: live
WITH mart AS (
    SELECT *, row_number() OVER (ORDER BY id_cliente, transaction_id, version_id) AS n FROM live
),
calls AS (
    SELECT
        *,
        coalesce(page_limit, 100)::HUGEINT AS size,
        coalesce(page_offset, 0)::HUGEINT AS skipped,
        size >= 0 AND skipped >= 0 AS accepted
    FROM api_requests
),
answers AS (
    SELECT request_id, amount
    FROM calls JOIN mart ON n > skipped AND n <= skipped + size
    WHERE endpoint = '/transactions' AND accepted
    UNION ALL
    SELECT request_id, amount
    FROM calls JOIN mart USING (id_cliente)
    WHERE endpoint = '/transactions_by_client'
    UNION ALL
    SELECT request_id, NULL FROM calls, processed_files WHERE endpoint = '/files_processed'
)
SELECT
    request_id, endpoint,
    CASE
        WHEN endpoint = '/transactions' THEN if(accepted, 'ok', 'rejected')
        WHEN endpoint = '/files_processed' OR count(a.request_id) > 0 THEN 'ok'
        ELSE 'not_found'
    END AS status,
    count(a.request_id) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM calls
LEFT JOIN answers a USING (request_id)
GROUP BY request_id, endpoint, accepted
