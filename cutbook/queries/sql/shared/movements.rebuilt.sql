-- uses: stored.none, steps, merged
SELECT * FROM merged WHERE valid_to IS NULL
