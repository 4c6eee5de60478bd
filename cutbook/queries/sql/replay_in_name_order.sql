-- uses: stored.none, steps.by_name, merged
SELECT
    transaction_id,
    id_cliente, movement_date, product, amount, description, fund, type, commercial_name,
    row_hash, opening.cut_file AS from_file, closing.cut_file AS to_file
FROM merged
JOIN steps opening ON opening.step = merged.step
LEFT JOIN steps closing ON closing.step = merged.end_step
