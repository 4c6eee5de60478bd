SELECT * FROM snapshot_transactions WHERE false
