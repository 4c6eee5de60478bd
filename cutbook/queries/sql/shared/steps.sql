-- uses: cuts
SELECT _batch_id, cut_no AS step, cut_time AS step_time FROM cuts
