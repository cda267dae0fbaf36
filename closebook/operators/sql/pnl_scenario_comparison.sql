-- needs: detail
SELECT * FROM monthly_pnl WHERE month_start >= DATE '2026-01-01' ORDER BY month_start, scenario
