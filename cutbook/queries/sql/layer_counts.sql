-- uses: staged, live
SELECT
    id_cliente,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'staging') AS staged_rows,
    count(*) FILTER (layer = 'snapshot') AS version_rows,
    count(*) FILTER (layer = 'current') AS current_rows
FROM (
    SELECT id_cliente, 'raw' AS layer FROM raw_transactions
    UNION ALL SELECT id_cliente, 'staging' FROM staged
    UNION ALL SELECT id_cliente, 'snapshot' FROM snapshot_transactions
    UNION ALL SELECT id_cliente, 'current' FROM live
)
GROUP BY id_cliente
