-- uses: live
WITH numbered AS (
    SELECT version_id, row_number() OVER (ORDER BY id_cliente, transaction_id, version_id) AS n
    FROM live
),
pages AS (
    SELECT
        request_id,
        coalesce(page_limit, 100)::HUGEINT AS size,
        coalesce(page_offset, 0)::HUGEINT AS skipped,
        size >= 0 AND skipped >= 0 AS accepted
    FROM api_requests
    WHERE endpoint = '/transactions'
)
SELECT
    request_id, accepted,
    count(n) AS row_count,
    arg_min(version_id, n) AS first_version_id,
    arg_max(version_id, n) AS last_version_id
FROM pages
LEFT JOIN numbered ON n > skipped AND n <= if(accepted, skipped + size, 0)
GROUP BY ALL
