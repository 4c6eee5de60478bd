-- uses: daily_flow
SELECT CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS series_no, product
FROM (SELECT DISTINCT product FROM daily_flow WHERE product IS NOT NULL)
