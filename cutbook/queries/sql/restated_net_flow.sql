-- uses: signed
SELECT *, (current_net - reported_net)::DECIMAL(28, 2) AS restatement
FROM (
    SELECT
        movement_date, product,
        sum(if(valid_from <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
            AND coalesce(valid_to, 'infinity') > TIMESTAMPTZ '2025-02-01 00:00:00+00',
            signed_amount, 0))::DECIMAL(28, 2) AS reported_net,
        sum(if(valid_to IS NULL, signed_amount, 0))::DECIMAL(28, 2) AS current_net
    FROM signed
    WHERE movement_date < DATE '2025-02-01'
    GROUP BY ALL
)
WHERE current_net <> reported_net
