-- uses: cut_diffs
SELECT transaction_id, id_cliente, outcome, old_amount, new_amount, old_row_hash, new_row_hash
FROM cut_diffs
WHERE cut_no = (SELECT max(cut_no) FROM cuts)
