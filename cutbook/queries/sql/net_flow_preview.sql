-- uses: daily_flow
SELECT row_number() OVER (ORDER BY movement_date, product NULLS LAST)::INTEGER AS position, *
FROM daily_flow
QUALIFY position <= 10
