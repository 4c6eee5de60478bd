-- uses: chain
WITH firsts AS (SELECT *, timezone('UTC', valid_from)::DATE AS seen_on FROM chain WHERE n = 1),
delays AS (
    SELECT
        product,
        (seen_on - movement_date)::INTEGER AS delay_days,
        cume_dist() OVER (PARTITION BY product ORDER BY seen_on - movement_date) AS cumulative_share
    FROM firsts
    WHERE movement_date IS NOT NULL AND seen_on > (SELECT min(seen_on) FROM firsts)
)
SELECT product, delay_days, count(*) AS transaction_count, cumulative_share
FROM delays
GROUP BY ALL
