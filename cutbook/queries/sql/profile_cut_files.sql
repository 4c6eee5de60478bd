-- uses: landed, file_columns
SELECT
    filename,
    (SELECT count(*) FROM landed WHERE filename IN (_source_file, 'all')) AS row_count,
    (SELECT count(DISTINCT [id_cliente]) FROM landed WHERE filename IN (_source_file, 'all'))
        AS client_count,
    column_names,
    if(filename = 'all', NULL, filename NOT IN (SELECT filename FROM processed_files)) AS pending
FROM (
    SELECT filename, string_agg(column_name, ',' ORDER BY place) AS column_names
    FROM file_columns
    GROUP BY filename
    UNION ALL
    SELECT 'all', string_agg(DISTINCT column_name, ',' ORDER BY column_name) FROM file_columns
)
