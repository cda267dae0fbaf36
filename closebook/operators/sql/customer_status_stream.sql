WITH sums AS (
  SELECT customer_id, month_start, greatest(sum(ending_mrr_usd), 0) AS balance FROM fact_subscription_mrr
  WHERE month_start <= DATE '2026-06-01' GROUP BY ALL
), spine AS (
  SELECT customer_id, unnest(range(min(month_start), DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start FROM sums GROUP BY 1
), months AS (
  SELECT customer_id, month_start, coalesce(balance, 0) AS balance,
    coalesce(lag(balance) OVER (PARTITION BY customer_id ORDER BY month_start), 0) AS previous
  FROM spine LEFT JOIN sums USING (customer_id, month_start)
), firsts AS (
  SELECT customer_id, min(month_start) AS first_active_month, count(*) AS active_months FROM months WHERE balance > 0 GROUP BY 1
), moves AS (
  SELECT * FROM months WHERE balance <> previous QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) = 1
)
SELECT f.customer_id, first_active_month, active_months, n.balance::DECIMAL(18,2) AS current_mrr_usd,
  v.month_start AS last_movement_month,
  CASE WHEN v.month_start = first_active_month THEN 'New' WHEN v.previous = 0 THEN 'Return' WHEN v.balance = 0 THEN 'Churn'
    WHEN v.balance > v.previous THEN 'Expansion' ELSE 'Contraction' END AS last_movement,
  (v.balance - v.previous)::DECIMAL(18,2) AS last_movement_usd
FROM firsts f JOIN moves v USING (customer_id) JOIN months n ON n.customer_id = f.customer_id AND n.month_start = DATE '2026-06-01'
