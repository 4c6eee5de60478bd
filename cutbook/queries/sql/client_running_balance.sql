-- uses: live
SELECT
    version_id, id_cliente, row_number() OVER lines AS line_no, movement_date, signed_amount,
    (sum(signed_amount) OVER lines)::DECIMAL(28, 2) AS balance
FROM live
WINDOW lines AS (
    PARTITION BY id_cliente ORDER BY movement_date NULLS LAST, transaction_id, version_id
)
