-- uses: product_totals, transaction_events
SELECT 'dim_current_transactions' AS mart, count(*) AS row_count, count(*) AS control_total
FROM live
UNION ALL
SELECT 'fct_historical_transactions', count(*), count(*) FROM transaction_events
UNION ALL
SELECT 'insights_by_product', count(*), (SELECT count(*) FROM live) FROM product_totals
UNION ALL
SELECT 'insights_by_change_trx', count(DISTINCT (_batch_id, _source_file, event_type)), count(*)
FROM transaction_events
