-- uses: cut_rows
SELECT * FROM cut_rows WHERE cut_no = (SELECT max(cut_no) FROM cuts)
