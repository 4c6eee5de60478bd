-- uses: live
-- Without column_name, whose spelling is open.
SELECT p.product, f.fund, count(l.version_id) AS transaction_count
FROM (SELECT DISTINCT product FROM live) p
CROSS JOIN (SELECT DISTINCT fund FROM live) f
LEFT JOIN live l ON l.product IS NOT DISTINCT FROM p.product AND l.fund IS NOT DISTINCT FROM f.fund
GROUP BY ALL
