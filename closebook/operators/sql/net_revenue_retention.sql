WITH bal AS (
  SELECT customer_id, month_start, greatest(sum(ending_mrr_usd), 0) AS b
  FROM fact_subscription_mrr GROUP BY ALL
), months AS (SELECT DISTINCT month_start FROM fact_subscription_mrr),
j AS (
  SELECT m.month_start, t.customer_id, t.b AS then_b, coalesce(n.b, 0) AS now_b
  FROM months m
  JOIN bal t ON t.month_start = (m.month_start - INTERVAL 12 MONTH)::DATE AND t.b > 0
  LEFT JOIN bal n ON n.customer_id = t.customer_id AND n.month_start = m.month_start
)
SELECT month_start, count(*)::BIGINT AS base_customers,
  round(sum(then_b) * 12, 2)::DECIMAL(18,2) AS starting_arr_usd,
  round(sum(now_b) * 12, 2)::DECIMAL(18,2) AS retained_arr_usd,
  round(sum(least(now_b, then_b)) * 12, 2)::DECIMAL(18,2) AS gross_retained_arr_usd,
  round(sum(now_b) / nullif(sum(then_b), 0), 4)::DOUBLE AS net_revenue_retention,
  round(sum(least(now_b, then_b)) / nullif(sum(then_b), 0), 4)::DOUBLE AS gross_revenue_retention
FROM j GROUP BY month_start
