-- uses: rekeys
WITH RECURSIVE links AS (
    SELECT old_transaction_id AS a, new_transaction_id AS b FROM rekeys
    UNION
    SELECT new_transaction_id, old_transaction_id FROM rekeys
),
reach AS (
    SELECT transaction_id, transaction_id AS other FROM snapshot_transactions
    UNION
    SELECT r.transaction_id, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT
    r.transaction_id,
    min(other) AS movement_id,
    count(DISTINCT other) AS id_count,
    bool_or(v.valid_to IS NULL) AS is_live
FROM reach r
JOIN snapshot_transactions v ON v.transaction_id = r.other
GROUP BY r.transaction_id
