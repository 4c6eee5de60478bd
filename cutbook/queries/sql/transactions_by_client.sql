-- uses: current_rows
SELECT * FROM current_rows WHERE id_cliente = 'CLI0000007'
