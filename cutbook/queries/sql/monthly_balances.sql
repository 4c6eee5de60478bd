-- uses: live
WITH movements AS (
    SELECT
        id_cliente, product, movement_date,
        ifnull(CASE type WHEN 'entrada' THEN amount WHEN 'salida' THEN -amount END, 0) AS change
    FROM live
    WHERE movement_date <= DATE '2025-01-31'
),
months AS (
    SELECT
        id_cliente, product,
        unnest(generate_series(date_trunc('month', min(movement_date)), DATE '2025-01-01',
            INTERVAL 1 MONTH))::DATE AS month_start
    FROM movements
    GROUP BY id_cliente, product
),
sums AS (
    SELECT
        s.id_cliente, s.product, month_start,
        count_if(movement_date >= month_start) AS movements,
        sum(if(movement_date < month_start, change, 0)) AS opening,
        sum(change) AS closing,
        sum((change::DECIMAL(38, 2) * 100)::HUGEINT
            * (last_day(month_start) - greatest(movement_date, month_start) + 1)) AS cent_days
    FROM months s
    JOIN movements m
        ON m.id_cliente = s.id_cliente AND m.product IS NOT DISTINCT FROM s.product
        AND movement_date <= last_day(month_start)
    GROUP BY ALL
)
SELECT
    id_cliente, product, month_start,
    movements::BIGINT AS transaction_count,
    opening::DECIMAL(28, 2) AS opening_balance,
    closing::DECIMAL(28, 2) AS closing_balance,
    ((sign(cent_days) * ((2 * abs(cent_days) + day(last_day(month_start)))
        // (2 * day(last_day(month_start)))))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
        AS avg_daily_balance
FROM sums
