-- The four sample cut files as text. The file name stands in for the random batch id.
WITH files AS (
    SELECT 'cut_20250304.parquet' AS _source_file, * FROM cut_20250304
    UNION ALL BY NAME
    SELECT
        'cut_20250306.parquet' AS _source_file, * EXCLUDE (date, amount, channel),
        strftime(date, '%Y-%m-%d') AS date,
        CASE
            WHEN isnan(amount) THEN 'NaN'
            WHEN isinf(amount) THEN if(amount > 0, 'Infinity', '-Infinity')
            WHEN amount = 0 THEN '0'
            ELSE regexp_replace(CAST(amount AS VARCHAR), '\.0$', '')
        END AS amount
    FROM cut_20250306
    UNION ALL BY NAME
    SELECT
        'cut_20250307.parquet' AS _source_file, * EXCLUDE (date, amount, merchant, tags),
        strftime(date, '%Y-%m-%d %H:%M:%S.%f') AS date,
        rtrim(rtrim(CAST(amount AS VARCHAR), '0'), '.') AS amount
    FROM cut_20250307
    UNION ALL BY NAME
    SELECT 'cut_20250308.parquet' AS _source_file, * FROM cut_20250308
)
SELECT
    *,
    _source_file AS _batch_id,
    timezone('UTC', strptime(_source_file, 'cut_%Y%m%d.parquet') + INTERVAL 26 HOUR) AS _loaded_at
FROM files
