-- uses: cut_rows
WITH RECURSIVE gaps AS (
    SELECT
        b.cut_no AS baseline, b._batch_id AS baseline_batch_id, c.cut_no,
        count(*) - count(r.transaction_id) AS missing_rows,
        (count(*) - count(r.transaction_id)) * 10 <= count(*) AS accepted
    FROM cut_rows b
    JOIN cuts c ON c.cut_no > b.cut_no
    LEFT JOIN cut_rows r ON r.cut_no = c.cut_no AND r.transaction_id = b.transaction_id
    GROUP BY ALL
),
verdicts AS (
    SELECT
        1::BIGINT AS cut_no, NULL::VARCHAR AS baseline_batch_id, NULL::BIGINT AS missing_rows,
        true AS accepted, 1::BIGINT AS last_accepted
    UNION ALL
    SELECT
        g.cut_no, g.baseline_batch_id, g.missing_rows,
        g.accepted, if(g.accepted, g.cut_no, g.baseline)
    FROM verdicts v
    JOIN gaps g ON g.baseline = v.last_accepted AND g.cut_no = v.cut_no + 1
)
SELECT _batch_id, staged_rows, baseline_batch_id, missing_rows, accepted
FROM cuts
JOIN verdicts USING (cut_no)
