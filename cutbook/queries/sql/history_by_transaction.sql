-- uses: transaction_events
SELECT * FROM transaction_events
