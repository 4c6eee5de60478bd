-- The versions of each transaction in order, and how each begins and ends.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from, version_id) AS n
    FROM snapshot_transactions
),
ended AS (
    SELECT
        v.*, s.valid_from AS next_from,
        v.valid_to IS NOT NULL AND (s.n IS NULL OR s.valid_from > v.valid_to) AS ends_deleted
    FROM numbered v
    LEFT JOIN numbered s ON s.transaction_id = v.transaction_id AND s.n = v.n + 1
)
SELECT v.*, coalesce(p.ends_deleted, true) AS starts_new
FROM ended v
LEFT JOIN ended p ON p.transaction_id = v.transaction_id AND p.n = v.n - 1
