-- uses: staged, client_events
WITH typed AS (
    SELECT 'staging' AS layer, _row_index AS record_id, * FROM staged
    UNION ALL BY NAME
    SELECT 'snapshot' AS layer, version_id AS record_id, * FROM snapshot_transactions
    UNION ALL BY NAME
    SELECT 'history' AS layer, version_id AS record_id, * FROM client_events
),
layers AS (
    SELECT *, strftime(movement_date, '%Y-%m-%d') AS date_text, amount::VARCHAR AS amount_text
    FROM typed
    UNION ALL BY NAME
    SELECT
        'raw' AS layer, _row_index AS record_id, date AS date_text, amount AS amount_text,
        * EXCLUDE (amount)
    FROM raw_transactions
)
SELECT
    layer, record_id,
    row_number() OVER (PARTITION BY layer ORDER BY date_text NULLS LAST, _loaded_at, record_id)
        AS position,
    date_text, amount_text, product, fund, type, description, commercial_name, _source_file,
    event_type
FROM layers
WHERE id_cliente = 'CLI0000007'
