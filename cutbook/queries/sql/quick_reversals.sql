-- uses: live
SELECT DISTINCT ON (r.version_id)
    r.version_id, o.version_id AS original_version_id, r.id_cliente, r.movement_date, r.type,
    r.amount, (r.movement_date - o.movement_date)::INTEGER AS days_between
FROM live r
JOIN live o
    ON o.id_cliente = r.id_cliente
    AND o.amount = r.amount
    AND o.product IS NOT DISTINCT FROM r.product
    AND o.fund IS NOT DISTINCT FROM r.fund
    AND o.type = CASE r.type WHEN 'entrada' THEN 'salida' WHEN 'salida' THEN 'entrada' END
WHERE r.amount <> 0 AND r.movement_date - o.movement_date BETWEEN if(r.type = 'salida', 0, 1) AND 7
ORDER BY o.movement_date DESC, o.version_id
