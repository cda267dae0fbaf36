-- needs: detail
SELECT * FROM detail
