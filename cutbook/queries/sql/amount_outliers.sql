-- uses: live
WITH sized AS (SELECT *, abs(amount)::DECIMAL(28, 2) AS size FROM live WHERE amount <> 0),
medians AS (
    SELECT product, type, list(size ORDER BY size)[(count(*) + 1) // 2] AS typical
    FROM sized
    GROUP BY product, type
)
SELECT
    version_id, id_cliente, s.product, s.type, amount,
    typical::DECIMAL(18, 2) AS typical_amount,
    if(size > typical, 'high', 'low') AS direction
FROM sized s
JOIN medians m ON m.product IS NOT DISTINCT FROM s.product AND m.type IS NOT DISTINCT FROM s.type
WHERE size >= typical * 100 OR size * 100 <= typical
