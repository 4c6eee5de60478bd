WITH ever_valid AS (
    SELECT * FROM snapshot_transactions WHERE coalesce(valid_to, 'infinity') > valid_from
)
SELECT *
FROM (
    SELECT v.* REPLACE (least(v.valid_to, (
        SELECT min(later.valid_from)
        FROM ever_valid later
        WHERE later.transaction_id = v.transaction_id
            AND (later.valid_from, later.version_id) > (v.valid_from, v.version_id)
    )) AS valid_to)
    FROM ever_valid v
)
WHERE valid_to IS DISTINCT FROM valid_from
