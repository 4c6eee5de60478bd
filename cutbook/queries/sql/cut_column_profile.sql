SELECT
    _batch_id, column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM raw_transactions UNPIVOT INCLUDE NULLS (
    value FOR column_name
    IN (id_cliente, date, product, amount, description, fund, type, commercial_name)
)
GROUP BY ALL
