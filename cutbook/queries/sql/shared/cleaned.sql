-- uses: delivered
-- Every row of `delivered`, typed and hashed.
SELECT
    *,
    md5(concat_ws('|', ifnull(id_cliente, '~'), ifnull(strftime(movement_date, '%Y-%m-%d'), '~'),
        ifnull(product, '~'), ifnull(fund, '~'), ifnull(type, '~'))) AS transaction_id,
    md5(concat_ws('|', ifnull(CAST(amount AS VARCHAR), '~'), ifnull(description, '~'),
        ifnull(commercial_name, '~'))) AS row_hash
FROM (
    SELECT
        d._row_index, d._source_file, d._batch_id, d._loaded_at,
        nullif(trim(d.id_cliente, ' '), '') AS id_cliente,
        CASE WHEN d.iso_date NOT LIKE '0000%' THEN TRY_CAST(d.iso_date AS DATE) END
            AS movement_date,
        nullif(trim(d.product, ' '), '') AS product,
        TRY_CAST(round(TRY_CAST(d.thousandths AS DECIMAL(38, 3)), 2) AS DECIMAL(18, 2)) AS amount,
        nullif(trim(d.description, ' '), '') AS description,
        nullif(lower(array_to_string(regexp_extract_all(d.fund, '[^[:space:]]+'), ' ')), '')
            AS fund,
        MAP {'entrada': 'entrada', 'in': 'entrada', 'salida': 'salida', 'out': 'salida'}
            [lower(trim(d.type, ' '))] AS type,
        nullif(lower(trim(d.commercial_name, ' ')), '') AS commercial_name
    FROM (
        SELECT
            *,
            regexp_extract(regexp_replace(date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1'),
                '^\d{4}-\d\d-\d\d') AS iso_date,
            regexp_extract(regexp_replace(amount, '(\.\d{3})\d+$', '\1'), '^-?\d+(\.\d{1,3})?$')
                AS thousandths
        FROM delivered
    ) d
)
