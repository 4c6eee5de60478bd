-- uses: live
SELECT product, fund, count(*) AS transaction_count FROM live GROUP BY ALL
