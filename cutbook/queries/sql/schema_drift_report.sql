-- uses: file_columns
WITH filled AS (
    UNPIVOT (
        SELECT 'cut_20250304.parquet' AS filename, count(COLUMNS(*)) FROM cut_20250304
        UNION ALL BY NAME
        SELECT 'cut_20250306.parquet' AS filename, count(COLUMNS(*)) FROM cut_20250306
        UNION ALL BY NAME
        SELECT 'cut_20250307.parquet' AS filename, count(COLUMNS(*)) FROM cut_20250307
        UNION ALL BY NAME
        SELECT 'cut_20250308.parquet' AS filename, count(COLUMNS(*)) FROM cut_20250308
    ) ON COLUMNS(* EXCLUDE (filename)) INTO NAME column_name VALUE filled_count
),
kinds AS (
    SELECT
        filename, column_name,
        CASE
            WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type = 'DATE' THEN 'date'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN column_type = 'DOUBLE' OR column_type LIKE 'DECIMAL%' THEN 'number'
            ELSE 'other'
        END AS kind
    FROM file_columns
),
files AS (
    SELECT filename, lag(filename) OVER (ORDER BY filename) AS earlier FROM kinds GROUP BY filename
),
expected AS (
    SELECT
        filename, true AS is_expected,
        unnest(['id_cliente', 'date', 'product', 'amount', 'description', 'fund', 'type',
            'commercial_name']) AS column_name
    FROM files
),
report AS (SELECT * FROM kinds FULL JOIN expected USING (filename, column_name))
SELECT
    r.filename, r.column_name,
    CASE WHEN r.kind IS NULL THEN 'missing' WHEN r.is_expected THEN 'present' ELSE 'extra' END
        AS status,
    r.kind,
    coalesce(filled_count, 0) AS filled_count,
    files.earlier IS NOT NULL AND r.kind IS DISTINCT FROM p.kind AS drifted
FROM report r
JOIN files USING (filename)
LEFT JOIN filled USING (filename, column_name)
LEFT JOIN kinds p ON p.filename = files.earlier AND p.column_name = r.column_name
