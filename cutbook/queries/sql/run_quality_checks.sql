-- uses: staged, live, client_events
SELECT layer, check_name, severity, failures, if(failures = 0, 'pass', severity) AS status
FROM (
    VALUES
        ('staging', 'id_cliente_not_null', 'error',
            (SELECT count(*) - count(id_cliente) FROM staged)),
        ('staging', 'row_hash_not_null', 'error', (SELECT count(*) - count(row_hash) FROM staged)),
        ('staging', 'amount_not_null', 'warn', (SELECT count(*) - count(amount) FROM staged)),
        ('staging', 'type_accepted', 'warn',
            (SELECT count(DISTINCT type) FROM staged WHERE type NOT IN ('entrada', 'salida'))),
        ('staging', 'amount_not_zero_when_typed', 'warn',
            (SELECT count(type) FROM staged WHERE amount = 0)),
        ('current', 'id_cliente_not_null', 'error',
            (SELECT count(*) - count(id_cliente) FROM live)),
        ('history', 'id_cliente_not_null', 'error',
            (SELECT count(*) - count(id_cliente) FROM client_events)),
        ('history', 'event_type_accepted', 'error',
            (SELECT count(DISTINCT event_type) FROM client_events
                WHERE event_type NOT IN ('new', 'corrected', 'deleted')))
) AS checks (layer, check_name, severity, failures)
