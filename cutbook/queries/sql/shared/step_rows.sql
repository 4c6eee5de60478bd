-- The staged rows of each of `steps`, which numbers the cuts to apply.
SELECT * FROM staged JOIN steps USING (_batch_id)
