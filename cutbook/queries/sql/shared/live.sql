-- uses: signed
SELECT * FROM signed WHERE valid_to IS NULL
