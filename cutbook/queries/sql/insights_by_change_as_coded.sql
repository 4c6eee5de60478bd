-- uses: client_events
SELECT _batch_id, _source_file, event_type, count(*) AS event_count
FROM client_events
GROUP BY ALL
