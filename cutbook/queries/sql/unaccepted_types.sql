SELECT
    lower(trim(type, ' ')) AS type_value,
    count(*) AS row_count,
    count(DISTINCT _batch_id) AS batch_count,
    min(_loaded_at) AS first_loaded_at
FROM raw_transactions
WHERE type_value NOT IN ('', 'entrada', 'in', 'salida', 'out')
GROUP BY type_value
