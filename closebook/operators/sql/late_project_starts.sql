WITH monthly AS (
  SELECT project_id, month_start FROM fact_project_financials WHERE month_start <= DATE '2026-06-01'
  GROUP BY ALL HAVING sum(revenue_usd) > 0
), started AS (SELECT project_id, min(month_start) AS first_revenue_month FROM monthly GROUP BY 1),
late AS (
  SELECT p.*, first_revenue_month,
    datediff('month', start_month, coalesce(first_revenue_month, DATE '2026-07-01')) AS k,
    datediff('month', start_month, planned_end_month) + 1 AS n
  FROM dim_project p LEFT JOIN started USING (project_id)
  WHERE start_month BETWEEN DATE '2023-01-01' AND DATE '2026-06-01'
), cents AS (SELECT *, (contract_value_usd * 100)::HUGEINT * least(k, n) AS c FROM late)
SELECT project_id, customer_name, region_name, project_type, status, start_month, first_revenue_month,
  k::INT AS months_late,
  CASE WHEN planned_end_month >= start_month
    THEN (sign(c) * ((2 * abs(c) + n) // (2 * n)))::DECIMAL(20,0)::DECIMAL(22,2) * 0.01 END::DECIMAL(18,2) AS delayed_revenue_usd
FROM cents LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_region r ON r.region_id = cents.region_id
WHERE k > 0
