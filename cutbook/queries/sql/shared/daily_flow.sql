-- uses: movements
SELECT
    movement_date,
    product,
    CAST(sum(if(type = 'entrada', amount, 0)) AS DECIMAL(28, 2)) AS total_entradas,
    CAST(sum(if(type = 'salida', amount, 0)) AS DECIMAL(28, 2)) AS total_salidas,
    CAST(sum(if(type = 'salida', -amount, if(type = 'entrada', amount, 0))) AS DECIMAL(28, 2))
        AS net_flow
FROM movements
WHERE movement_date IS NOT NULL
GROUP BY ALL
