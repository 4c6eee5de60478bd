-- uses: cut_diffs
SELECT
    _batch_id,
    count(*) FILTER (outcome = 'new') AS new_count,
    count(*) FILTER (outcome = 'corrected') AS corrected_count,
    count(*) FILTER (outcome = 'deleted') AS deleted_count,
    count(*) FILTER (outcome = 'unchanged') AS unchanged_count,
    sum(old_net)::DECIMAL(28, 2) AS opening_net,
    sum(if(outcome = 'new', new_net, 0))::DECIMAL(28, 2) AS added_net,
    sum(if(outcome = 'corrected', new_net - old_net, 0))::DECIMAL(28, 2) AS adjusted_net,
    sum(if(outcome = 'deleted', old_net, 0))::DECIMAL(28, 2) AS removed_net,
    sum(new_net)::DECIMAL(28, 2) AS closing_net
FROM (
    SELECT
        *,
        CASE type WHEN 'entrada' THEN 1 WHEN 'salida' THEN -1 ELSE 0 END AS direction,
        coalesce(old_amount, 0)::DECIMAL(28, 2) * direction AS old_net,
        coalesce(new_amount, 0)::DECIMAL(28, 2) * direction AS new_net
    FROM cut_diffs
)
GROUP BY _batch_id
