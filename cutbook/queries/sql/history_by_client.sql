-- uses: client_events
SELECT * EXCLUDE (row_hash, _loaded_at) FROM client_events
