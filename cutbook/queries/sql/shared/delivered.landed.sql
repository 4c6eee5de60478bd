-- uses: landed
SELECT * FROM landed
