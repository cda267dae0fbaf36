-- needs: customer_revenue
, streams AS (
  SELECT 'Subscription' AS revenue_stream, month_start, customer_id, segment, subscription_revenue_usd AS usd, ending_arr_usd AS arr
  FROM customer_revenue_monthly
  UNION ALL
  SELECT 'Services', month_start, customer_id, segment, services_revenue_usd, 1 FROM customer_revenue_monthly
),
customers AS (
  SELECT revenue_stream, customer_id, segment,
         coalesce(sum(usd) FILTER (month_start BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'), 0) AS prior,
         coalesce(sum(usd) FILTER (month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS current,
         max(revenue_stream) = 'Subscription' AND coalesce(sum(arr) FILTER (month_start = DATE '2026-06-01'), 0) = 0 AS ended
  FROM streams GROUP BY ALL
)
SELECT revenue_stream, segment,
       CASE WHEN prior = 0 THEN 'New' WHEN current = 0 OR ended THEN 'Lost' WHEN current > prior THEN 'Growth'
            WHEN current < prior THEN 'Decline' ELSE 'Unchanged' END AS driver,
       count(*) AS customer_count, sum(prior)::DECIMAL(18,2) AS h1_2025_revenue_usd,
       sum(current)::DECIMAL(18,2) AS h1_2026_revenue_usd, sum(current - prior)::DECIMAL(18,2) AS change_usd
FROM customers WHERE prior <> 0 OR current <> 0 GROUP BY 1, 2, 3
