-- uses: movements.rebuilt, product_totals
SELECT * FROM product_totals
