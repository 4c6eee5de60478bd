-- uses: movements
-- The average is worked out in whole cents, because avg() of a decimal is a double here.
SELECT
    product, fund, type, transaction_count, total_amount,
    CAST(CAST(sign(cents) * (abs(cents) // n + if(2 * (abs(cents) % n) >= n, 1, 0))
        AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)) AS avg_amount
FROM (
    SELECT
        product, fund, type,
        count(*) AS transaction_count,
        CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
        CAST(sum(amount) * 100 AS HUGEINT) AS cents,
        nullif(count(amount), 0) AS n
    FROM movements
    GROUP BY ALL
)
