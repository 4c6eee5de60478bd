-- uses: live, movements.last_cut
WITH newest AS (
    SELECT DISTINCT ON (transaction_id) * FROM live ORDER BY valid_from DESC, version_id DESC
),
closed AS (
    SELECT transaction_id, count(*) AS n
    FROM live ANTI JOIN movements USING (transaction_id, row_hash)
    GROUP BY ALL
),
added AS (
    SELECT transaction_id, count(*) AS n
    FROM movements ANTI JOIN live USING (transaction_id, row_hash)
    GROUP BY ALL
)
SELECT
    transaction_id,
    coalesce(m.id_cliente, s.id_cliente) AS id_cliente,
    CASE
        WHEN s.row_hash IS NULL THEN 'new'
        WHEN m.row_hash IS NULL THEN 'deleted'
        WHEN added.n > 0 THEN 'corrected'
        WHEN closed.n > 0 THEN 'tidied'
        ELSE 'unchanged'
    END AS outcome,
    s.amount AS stored_amount,
    m.amount AS cut_amount,
    coalesce(closed.n, 0) AS versions_closed,
    coalesce(added.n, 0) AS versions_added
FROM newest s
FULL JOIN movements m USING (transaction_id)
LEFT JOIN closed USING (transaction_id)
LEFT JOIN added USING (transaction_id)
WHERE EXISTS (FROM movements)
