-- uses: delivered.landed, cut_diffs
-- Without _batch_id, which is random.
SELECT cut_file AS _source_file, outcome AS event_type, count(*) AS event_count
FROM cut_diffs
WHERE outcome <> 'unchanged'
GROUP BY ALL
