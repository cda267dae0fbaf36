WITH f AS (
  SELECT project_id, sum(revenue_usd) AS rev, sum(direct_labor_cost_usd) AS labor,
    sum(subcontractor_cost_usd) AS sub, sum(travel_cost_usd) AS travel,
    sum(gross_profit_usd) AS gp, sum(billable_hours) AS hours
  FROM fact_project_financials GROUP BY project_id
)
SELECT p.project_id, c.customer_name, c.segment, r.region_name, p.project_type, p.contract_type,
  p.start_month, p.planned_end_month, p.status,
  round(rev, 2)::DECIMAL(18,2) AS revenue_to_date_usd,
  round(labor, 2)::DECIMAL(18,2) AS direct_labor_cost_usd,
  round(sub, 2)::DECIMAL(18,2) AS subcontractor_cost_usd,
  round(travel, 2)::DECIMAL(18,2) AS travel_cost_usd,
  round(gp, 2)::DECIMAL(18,2) AS gross_profit_usd,
  round(gp / nullif(rev, 0), 4)::DOUBLE AS gross_margin_pct,
  round(rev / nullif(hours, 0), 2)::DECIMAL(18,2) AS realized_bill_rate_usd
FROM dim_project p JOIN f USING (project_id)
JOIN dim_customer c ON c.customer_id = p.customer_id
JOIN dim_region r ON r.region_id = p.region_id
