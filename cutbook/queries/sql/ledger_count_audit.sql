-- Without batch_id, which is random.
WITH files(filename, processed_at, row_count) AS (
    VALUES
        ('cut_20250304.parquet', TIMESTAMPTZ '2025-03-30 02:00:00Z', (SELECT count(*) FROM cut_20250304)),
        ('cut_20250306.parquet', TIMESTAMPTZ '2025-03-31 02:00:00Z', (SELECT count(*) FROM cut_20250306)),
        ('cut_20250307.parquet', TIMESTAMPTZ '2025-04-01 02:00:00Z', (SELECT count(*) FROM cut_20250307)),
        ('cut_20250308.parquet', TIMESTAMPTZ '2025-04-02 02:00:00Z', (SELECT count(*) FROM cut_20250308))
)
SELECT
    *,
    if(processed_at >= TIMESTAMPTZ '2025-04-01 00:00:00Z', row_count, 0) AS raw_rows,
    row_count - raw_rows AS archived_rows,
    0::BIGINT AS missing_rows
FROM files
