-- uses: drop_superseded
SELECT * FROM drop_superseded
