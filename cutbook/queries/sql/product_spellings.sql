-- uses: live
SELECT
    product,
    first(product) OVER (PARTITION BY label ORDER BY transaction_count DESC, product)
        AS usual_spelling,
    transaction_count,
    net_amount
FROM (
    SELECT
        product,
        lower(array_to_string(regexp_extract_all(product, '[^[:space:]]+'), ' ')) AS label,
        count(*) AS transaction_count,
        sum(signed_amount)::DECIMAL(28, 2) AS net_amount
    FROM live
    GROUP BY product
)
WHERE label <> ''
QUALIFY product <> usual_spelling
