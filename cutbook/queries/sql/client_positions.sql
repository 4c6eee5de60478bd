-- uses: live
SELECT
    id_cliente, product, fund,
    count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (type = 'entrada'), 0)::DECIMAL(28, 2) AS total_entradas,
    coalesce(sum(amount) FILTER (type = 'salida'), 0)::DECIMAL(28, 2) AS total_salidas,
    sum(signed_amount)::DECIMAL(28, 2) AS balance,
    min(movement_date) AS first_date,
    max(movement_date) AS last_date
FROM live
GROUP BY ALL
