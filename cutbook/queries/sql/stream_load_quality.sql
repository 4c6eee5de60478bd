-- uses: cleaned
SELECT
    timezone('UTC', _loaded_at)::DATE AS load_date,
    count(*) AS row_count,
    count(*) - count(id_cliente) AS no_client,
    count(*) - count(movement_date) AS no_date,
    count(*) - count(amount) AS no_amount,
    count(*) - count(type) AS no_type,
    count(type) FILTER (amount = 0) AS zero_typed
FROM cleaned
GROUP BY load_date
