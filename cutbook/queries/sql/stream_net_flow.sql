-- uses: movements.last_cut, daily_flow
SELECT * FROM daily_flow
