-- The columns of the four sample cut files, in file order.
SELECT *
FROM (
    SELECT 'cut_20250304.parquet' AS filename, row_number() OVER () AS place, *
    FROM (DESCRIBE cut_20250304)
    UNION ALL
    SELECT 'cut_20250306.parquet' AS filename, row_number() OVER () AS place, *
    FROM (DESCRIBE cut_20250306)
    UNION ALL
    SELECT 'cut_20250307.parquet' AS filename, row_number() OVER () AS place, *
    FROM (DESCRIBE cut_20250307)
    UNION ALL
    SELECT 'cut_20250308.parquet' AS filename, row_number() OVER () AS place, *
    FROM (DESCRIBE cut_20250308)
)
WHERE column_name <> '_row_index'
