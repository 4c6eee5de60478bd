-- uses: product_totals
SELECT
    *,
    row_number() OVER (
        ORDER BY total_amount DESC NULLS FIRST, product NULLS LAST, fund NULLS LAST, type NULLS LAST
    ) AS position
FROM product_totals
