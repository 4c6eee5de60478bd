-- uses: cuts
SELECT _batch_id, 1 AS step, cut_time AS step_time FROM cuts ORDER BY cut_no DESC LIMIT 1
