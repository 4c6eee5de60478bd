-- uses: stored.none, steps, merged
SELECT * EXCLUDE (step, end_step) FROM merged
