SELECT * REPLACE (if(reopened, NULL, valid_to) AS valid_to)
FROM (
    SELECT *, (valid_to > TIMESTAMPTZ '2025-02-15 00:00:00+00') IS TRUE AS reopened
    FROM snapshot_transactions
    WHERE valid_from <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
)
