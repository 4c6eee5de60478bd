-- uses: cuts
SELECT
    arg_max(_batch_id, cut_no) AS _batch_id,
    row_number() OVER (ORDER BY cut_file) AS step,
    max(cut_time) AS step_time,
    cut_file
FROM cuts
GROUP BY cut_file
