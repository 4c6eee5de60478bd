-- uses: stored, steps.latest, merged
SELECT * EXCLUDE (step, end_step) FROM merged
