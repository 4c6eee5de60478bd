-- uses: cut_diffs
SELECT
    _batch_id, transaction_id, outcome AS event_type, cut_time AS changed_at,
    old_amount, new_amount, old_row_hash, new_row_hash
FROM cut_diffs
WHERE outcome <> 'unchanged'
