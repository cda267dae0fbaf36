WITH s AS (
  SELECT project_id, sum(billable_hours) AS h, sum(revenue_usd) AS r,
    sum(direct_labor_cost_usd) + sum(subcontractor_cost_usd) + sum(travel_cost_usd) AS c
  FROM fact_project_financials GROUP BY 1
), v AS (
  SELECT p.*, r, r - c AS profit, round((h::DECIMAL(14,2) * blended_bill_rate_usd::DECIMAL(10,2)), 2) AS contracted,
    round(h::DECIMAL(14,2) * blended_bill_rate_usd::DECIMAL(10,2) * target_margin_pct, 2) AS target
  FROM dim_project p JOIN s USING (project_id)
)
SELECT project_id, customer_name, region_name, project_type, contract_type, status, r::DECIMAL(18,2) AS revenue_usd,
  contracted::DECIMAL(18,2) AS contracted_revenue_usd, profit::DECIMAL(18,2) AS actual_profit_usd,
  target::DECIMAL(18,2) AS target_profit_usd, (profit - target)::DECIMAL(18,2) AS gap_usd,
  (r - contracted)::DECIMAL(18,2) AS rate_effect_usd, (profit - target - r + contracted)::DECIMAL(18,2) AS cost_effect_usd
FROM v LEFT JOIN dim_customer c ON c.customer_id = v.customer_id LEFT JOIN dim_region g ON g.region_id = v.region_id
