-- needs: detail
SELECT * FROM monthly_pnl
