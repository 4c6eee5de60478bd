-- uses: current_rows
SELECT
    row_number() OVER (ORDER BY movement_date NULLS LAST, transaction_id, version_id) AS position,
    * EXCLUDE (valid_from, last_updated_at)
FROM current_rows
