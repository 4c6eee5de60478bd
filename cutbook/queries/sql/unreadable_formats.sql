-- uses: cleaned
SELECT
    column_name,
    regexp_replace(masked, '\pL+', 'a', 'g') AS shape,
    min(text) AS example,
    count(*) AS row_count,
    count(DISTINCT _batch_id) AS batch_count,
    min(_loaded_at) AS first_loaded_at
FROM (
    SELECT 'date' AS column_name, date AS text, regexp_replace(date, '\d', '9', 'g') AS masked, *
    FROM raw_transactions
    WHERE _row_index IN (SELECT _row_index FROM cleaned WHERE movement_date IS NULL)
    UNION ALL
    SELECT 'amount', amount, regexp_replace(amount, '\d+', '9', 'g'), *
    FROM raw_transactions
    WHERE _row_index IN (SELECT _row_index FROM cleaned WHERE amount IS NULL)
)
WHERE regexp_matches(text, '[^ ]')
GROUP BY column_name, shape
