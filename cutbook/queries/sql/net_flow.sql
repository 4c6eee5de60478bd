-- uses: daily_flow
SELECT * FROM daily_flow
