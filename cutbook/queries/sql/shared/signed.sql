SELECT
    *,
    CAST(coalesce(CASE type WHEN 'entrada' THEN amount WHEN 'salida' THEN -amount END, 0)
        AS DECIMAL(18, 2)) AS signed_amount
FROM snapshot_transactions
