-- needs: customer_revenue
SELECT * FROM customer_revenue_monthly
