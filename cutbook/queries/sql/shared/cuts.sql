-- uses: staged
SELECT
    _batch_id, max(_loaded_at) AS cut_time, max(_source_file) AS cut_file, count(*) AS staged_rows,
    row_number() OVER (ORDER BY max(_loaded_at), _batch_id) AS cut_no
FROM staged
GROUP BY _batch_id
