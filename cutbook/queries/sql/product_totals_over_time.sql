-- uses: signed
SELECT
    filename, product, processed_at,
    count(*) AS transaction_count,
    count(DISTINCT id_cliente) AS client_count,
    sum(signed_amount)::DECIMAL(28, 2) AS net_amount
FROM processed_files
JOIN signed ON valid_from <= processed_at AND coalesce(valid_to, 'infinity') > processed_at
GROUP BY ALL
