SELECT
    *,
    false AS is_deleted,
    if(version_id = first(version_id) OVER client, 'new', 'corrected') AS event_type
FROM snapshot_transactions
WINDOW client AS (PARTITION BY id_cliente ORDER BY valid_from, transaction_id, version_id)
