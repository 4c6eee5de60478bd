-- uses: current_rows
SELECT row_number() OVER (ORDER BY id_cliente, transaction_id, version_id) AS position, *
FROM current_rows
QUALIFY position <= 100
