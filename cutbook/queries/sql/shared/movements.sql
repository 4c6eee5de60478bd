-- uses: live
SELECT * FROM live
