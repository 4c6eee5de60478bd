-- uses: landed
SELECT * FROM landed WHERE _source_file NOT IN (SELECT filename FROM processed_files)
