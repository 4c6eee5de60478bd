-- uses: cut_rows
SELECT
    r.transaction_id,
    r._batch_id AS return_batch_id,
    seen._batch_id AS last_seen_batch_id,
    (r.cut_no - seen.cut_no - 1)::INTEGER AS cuts_missed,
    r.id_cliente,
    r.row_hash <> seen.row_hash AS value_changed
FROM cut_rows r
JOIN cut_rows seen ON seen.transaction_id = r.transaction_id AND seen.cut_no < r.cut_no
QUALIFY seen.cut_no = max(seen.cut_no) OVER (PARTITION BY r.transaction_id, r.cut_no)
    AND cuts_missed > 0
