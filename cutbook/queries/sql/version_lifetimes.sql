-- uses: chain
SELECT
    product, outcome,
    count(*) AS version_count,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT
        product,
        CASE WHEN valid_to IS NULL THEN 'open' WHEN ends_deleted THEN 'deleted' ELSE 'corrected' END
            AS outcome,
        if(valid_to < valid_from, 0, (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000)
            AS seconds
    FROM chain
)
GROUP BY product, outcome
