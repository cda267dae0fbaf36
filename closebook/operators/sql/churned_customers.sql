WITH c AS (
  SELECT customer_id, month_start, sum(churn_mrr_usd) AS churn FROM fact_subscription_mrr
  WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01' GROUP BY ALL HAVING sum(churn_mrr_usd) > 0
)
SELECT c.customer_id, c.month_start, d.customer_name, d.segment, round(churn * 12, 2)::DECIMAL(18,2) AS churn_arr_usd
FROM c LEFT JOIN dim_customer d USING (customer_id)
