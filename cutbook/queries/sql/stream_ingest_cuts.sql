-- uses: delivered.pending, stored, steps, merged
SELECT * EXCLUDE (_batch_id, _loaded_at, step, end_step) FROM merged
