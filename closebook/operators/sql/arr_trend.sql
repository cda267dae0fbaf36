-- needs: bridge
SELECT * FROM arr_bridge_monthly WHERE month_start >= DATE '2025-01-01' ORDER BY month_start
