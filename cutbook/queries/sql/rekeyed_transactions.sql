-- uses: rekeys
SELECT * FROM rekeys
