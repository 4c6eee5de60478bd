-- uses: cleaned
SELECT
    'transaction_id' AS hash_kind, transaction_id AS hash_value,
    count(DISTINCT (id_cliente, movement_date, product, fund, type)) AS combination_count,
    count(*) AS row_count
FROM cleaned
WHERE id_cliente IS NOT NULL
GROUP BY transaction_id
HAVING combination_count > 1
UNION ALL
SELECT
    'row_hash', row_hash,
    count(DISTINCT (amount, description, commercial_name)) AS combination_count,
    count(*)
FROM cleaned
WHERE id_cliente IS NOT NULL
GROUP BY row_hash
HAVING combination_count > 1
