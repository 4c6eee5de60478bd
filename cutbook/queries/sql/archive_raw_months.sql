SELECT
    load_month,
    if(load_month = max(load_month) OVER (), 'raw', 'archive') AS stored_in,
    count(*) AS row_count,
    count(DISTINCT _batch_id) AS batch_count,
    min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at
FROM (SELECT *, strftime(timezone('UTC', _loaded_at), '%Y_%m') AS load_month FROM raw_transactions)
GROUP BY load_month
