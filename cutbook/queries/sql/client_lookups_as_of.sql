SELECT
    r.request_id, r.id_cliente, r.requested_at,
    count(v.version_id) > 0 AS found,
    count(v.version_id) AS transaction_count,
    coalesce(sum(v.amount), 0)::DECIMAL(28, 2) AS total_amount
FROM api_requests r
LEFT JOIN snapshot_transactions v
    ON v.id_cliente = r.id_cliente
    AND v.valid_from <= r.requested_at
    AND coalesce(v.valid_to, 'infinity') > r.requested_at
WHERE r.endpoint = '/transactions_by_client'
GROUP BY ALL
