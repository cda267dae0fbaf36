SELECT m.* FROM fact_subscription_mrr m
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = m.customer_id)
