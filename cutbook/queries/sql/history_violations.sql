-- uses: chain
SELECT version_id, 'several_open' AS violation, transaction_id, valid_from, valid_to
FROM chain
WHERE valid_to IS NULL
QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
UNION ALL
SELECT version_id, 'overlaps_next', transaction_id, valid_from, valid_to
FROM chain
WHERE coalesce(valid_to, 'infinity') > next_from
UNION ALL
SELECT version_id, 'empty_interval', transaction_id, valid_from, valid_to
FROM chain
WHERE valid_to <= valid_from
