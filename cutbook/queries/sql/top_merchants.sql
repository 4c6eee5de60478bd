-- uses: live
SELECT
    product,
    row_number() OVER (PARTITION BY product ORDER BY sum(amount) DESC, commercial_name)::INTEGER
        AS position,
    commercial_name,
    sum(amount)::DECIMAL(28, 2) AS total_salidas,
    count(*) AS transaction_count,
    count(DISTINCT id_cliente) AS client_count
FROM live
WHERE type = 'salida' AND amount IS NOT NULL AND commercial_name IS NOT NULL
GROUP BY product, commercial_name
QUALIFY position <= 10
