WITH recleaned AS (
    SELECT * REPLACE (
        nullif(lower(array_to_string(regexp_extract_all(product, '[^[:space:]]+'), ' ')), '')
            AS product
    )
    FROM snapshot_transactions
),
versions AS (
    SELECT
        *,
        md5(concat_ws('|', id_cliente, ifnull(strftime(movement_date, '%Y-%m-%d'), '~'),
            ifnull(product, '~'), ifnull(fund, '~'), ifnull(type, '~'))) AS new_id
    FROM recleaned
),
instants AS (
    SELECT new_id, valid_from AS instant FROM versions
    UNION
    SELECT new_id, valid_to FROM versions WHERE valid_to IS NOT NULL
),
holders AS (
    SELECT i.new_id, instant, first(version_id ORDER BY valid_from DESC, version_id DESC) AS holder
    FROM instants i
    LEFT JOIN versions v
        ON v.new_id = i.new_id AND valid_from <= instant AND ifnull(valid_to, 'infinity') > instant
    GROUP BY ALL
),
changes AS (
    SELECT * FROM holders
    QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY new_id ORDER BY instant)
),
stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY new_id ORDER BY instant) AS ending FROM changes
)
SELECT
    version_id AS old_version_id, v.transaction_id AS old_transaction_id,
    v.new_id AS transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    row_hash, _source_file, _batch_id, _loaded_at,
    instant AS valid_from, ending AS valid_to
FROM stretches
JOIN versions v ON version_id = holder
