-- uses: stored, steps.outstanding, merged
SELECT * EXCLUDE (step, end_step) FROM merged
