-- uses: chain
WITH olds AS (
    SELECT * FROM chain WHERE ends_deleted AND amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id_cliente, row_hash, valid_to) = 1
),
news AS (
    SELECT * FROM chain WHERE starts_new AND amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id_cliente, row_hash, valid_from) = 1
)
SELECT
    o.version_id AS old_version_id, n.version_id AS new_version_id,
    o.transaction_id AS old_transaction_id, n.transaction_id AS new_transaction_id,
    o.id_cliente, o.valid_to AS changed_at,
    concat_ws(',',
        if(o.movement_date IS DISTINCT FROM n.movement_date, 'movement_date', NULL),
        if(o.product IS DISTINCT FROM n.product, 'product', NULL),
        if(o.fund IS DISTINCT FROM n.fund, 'fund', NULL),
        if(o.type IS DISTINCT FROM n.type, 'type', NULL)) AS changed_fields
FROM olds o
JOIN news n ON n.id_cliente = o.id_cliente AND n.row_hash = o.row_hash AND n.valid_from = o.valid_to
WHERE n.transaction_id <> o.transaction_id
