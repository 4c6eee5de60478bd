-- uses: stored.none, steps, merged, cut_diffs
SELECT
    d.transaction_id, v.id_cliente, v.movement_date, v.product, v.amount,
    v.description, v.fund, v.type, v.commercial_name,
    d.cut_file AS _source_file, d._batch_id, d.cut_time AS valid_from,
    lead(d.cut_time) OVER (PARTITION BY d.transaction_id ORDER BY d.cut_no) AS valid_to,
    d.outcome = 'deleted' AS is_deleted, d.outcome AS event_type
FROM cut_diffs d
JOIN merged v
    ON v.transaction_id = d.transaction_id
    AND d.cut_no = if(d.outcome = 'deleted', v.end_step, v.step)
