-- uses: daily_flow
SELECT
    dense_rank() OVER (ORDER BY product)::INTEGER AS series_no,
    product,
    row_number() OVER (PARTITION BY product ORDER BY movement_date)::INTEGER AS point_no,
    movement_date,
    net_flow
FROM daily_flow
WHERE product IS NOT NULL
