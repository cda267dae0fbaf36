SELECT customer_id, month_start, recognized_revenue_usd AS stored_revenue_usd,
  round((opening_mrr_usd + ending_mrr_usd) * 0.5, 2)::DECIMAL(18,2) AS derived_revenue_usd,
  (recognized_revenue_usd - round((opening_mrr_usd + ending_mrr_usd) * 0.5, 2))::DECIMAL(18,2) AS difference_usd
FROM fact_subscription_mrr
