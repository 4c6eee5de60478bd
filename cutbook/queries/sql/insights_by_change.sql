-- uses: transaction_events
SELECT _batch_id, _source_file, event_type, count(*) AS event_count
FROM transaction_events
GROUP BY ALL
