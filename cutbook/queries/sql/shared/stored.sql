SELECT * FROM snapshot_transactions
