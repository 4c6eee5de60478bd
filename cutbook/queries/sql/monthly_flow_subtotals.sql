-- uses: live
SELECT
    CASE grouping(month_start, product, fund)
        WHEN 0 THEN 'fund' WHEN 1 THEN 'product' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start, product, fund,
    count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (type = 'entrada'), 0)::DECIMAL(28, 2) AS total_entradas,
    coalesce(sum(amount) FILTER (type = 'salida'), 0)::DECIMAL(28, 2) AS total_salidas,
    sum(signed_amount)::DECIMAL(28, 2) AS net_flow
FROM (SELECT *, date_trunc('month', movement_date)::DATE AS month_start FROM live)
WHERE movement_date IS NOT NULL
GROUP BY ROLLUP (month_start, product, fund)
HAVING count(*) > 0
