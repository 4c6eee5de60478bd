-- uses: chain
SELECT
    b.version_id, b.transaction_id, b.amount AS withdrawn_amount, c.amount AS restored_amount,
    b.valid_from AS corrected_at, c.valid_from AS reverted_at,
    (epoch_us(c.valid_from) - epoch_us(b.valid_from)) // 1000000 AS seconds_in_force
FROM chain a
JOIN chain b ON b.transaction_id = a.transaction_id AND b.n = a.n + 1 AND NOT b.starts_new
JOIN chain c ON c.transaction_id = a.transaction_id AND c.n = a.n + 2 AND NOT c.starts_new
WHERE c.row_hash = a.row_hash AND c.row_hash <> b.row_hash
