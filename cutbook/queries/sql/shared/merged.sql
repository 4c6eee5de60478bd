-- uses: step_rows
-- `stored` after all `steps`: a version lasts until the first step that lacks its pair of hashes.
WITH held AS (
    SELECT transaction_id, row_hash, step FROM step_rows
    UNION
    SELECT transaction_id, row_hash, 0 FROM stored WHERE valid_to IS NULL
),
versions AS (
    SELECT *, 0 AS step FROM stored
    UNION ALL BY NAME
    SELECT r.*, r.step_time AS valid_from
    FROM step_rows r
    ANTI JOIN held h
        ON h.transaction_id = r.transaction_id AND h.row_hash = r.row_hash AND h.step = r.step - 1
),
endings AS (
    SELECT v.transaction_id, v.row_hash, v.step, min(s.step) AS end_step
    FROM versions v
    JOIN steps s ON s.step > v.step
    ANTI JOIN held h
        ON h.transaction_id = v.transaction_id AND h.row_hash = v.row_hash AND h.step = s.step
    GROUP BY ALL
)
SELECT
    v.transaction_id, v.id_cliente, v.movement_date, v.product, v.amount,
    v.description, v.fund, v.type, v.commercial_name, v.row_hash,
    v._source_file, v._batch_id, v._loaded_at, v.valid_from,
    coalesce(v.valid_to, s.step_time) AS valid_to, v.step, e.end_step
FROM versions v
LEFT JOIN endings e USING (transaction_id, row_hash, step)
LEFT JOIN steps s ON s.step = e.end_step
