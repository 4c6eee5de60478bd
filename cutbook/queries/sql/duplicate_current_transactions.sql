-- uses: live
SELECT transaction_id, count(*) AS row_count FROM live GROUP BY ALL HAVING count(*) > 1
