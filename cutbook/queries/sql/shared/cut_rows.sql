-- uses: cuts
SELECT * FROM staged JOIN cuts USING (_batch_id)
