-- needs: bridge
SELECT * FROM arr_bridge_monthly
