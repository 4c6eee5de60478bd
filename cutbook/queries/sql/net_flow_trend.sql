-- uses: live
WITH calendar AS (
    SELECT
        product,
        unnest(generate_series(min(movement_date), max(movement_date), INTERVAL 1 DAY))::DATE AS day
    FROM live
    GROUP BY product
),
days AS (
    SELECT c.product, c.day, coalesce(sum(l.signed_amount), 0) AS net
    FROM calendar c
    LEFT JOIN live l ON l.product IS NOT DISTINCT FROM c.product AND l.movement_date = c.day
    GROUP BY ALL
)
SELECT
    product,
    day AS movement_date,
    net::DECIMAL(28, 2) AS net_flow,
    (sum(net) OVER (PARTITION BY product ORDER BY day RANGE INTERVAL 6 DAY PRECEDING))
        ::DECIMAL(28, 2) AS net_flow_7d,
    (sum(net) OVER (PARTITION BY product ORDER BY day))::DECIMAL(28, 2) AS cumulative_net
FROM days
