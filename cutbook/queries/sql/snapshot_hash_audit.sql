SELECT
    version_id,
    transaction_id,
    md5(concat_ws('|', id_cliente, ifnull(strftime(movement_date, '%Y-%m-%d'), '~'),
        ifnull(product, '~'), ifnull(fund, '~'), ifnull(type, '~'))) AS expected_transaction_id,
    row_hash,
    md5(concat_ws('|', ifnull(CAST(amount AS VARCHAR), '~'), ifnull(description, '~'),
        ifnull(commercial_name, '~'))) AS expected_row_hash
FROM snapshot_transactions
WHERE transaction_id <> expected_transaction_id OR row_hash <> expected_row_hash
