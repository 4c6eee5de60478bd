-- uses: cleaned
SELECT
    _row_index, column_name, _batch_id, raw_value,
    if(regexp_matches(raw_value, '[^ ]'), 'invalid', 'missing') AS reason,
    row_dropped
FROM (
    SELECT
        r._row_index, r._batch_id, c.id_cliente IS NULL AS row_dropped,
        unnest(['id_cliente', 'date', 'amount', 'type']) AS column_name,
        unnest([r.id_cliente, r.date, r.amount, r.type]) AS raw_value,
        unnest([c.id_cliente IS NULL, c.movement_date IS NULL, c.amount IS NULL, c.type IS NULL])
            AS rejected
    FROM raw_transactions r
    JOIN cleaned c USING (_row_index)
)
WHERE rejected
