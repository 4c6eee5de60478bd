-- uses: staged
SELECT _batch_id, transaction_id, id_cliente, product, fund, amount, type
FROM staged
WHERE amount = 0 AND type IN ('entrada', 'salida')
