WITH f AS (
  SELECT project_id, sum(revenue_usd) AS rev, sum(gross_profit_usd) AS gp, sum(billable_hours) AS hours
  FROM fact_project_financials GROUP BY project_id
), m AS (
  SELECT p.project_id, c.customer_name, p.project_type, p.contract_type,
    round(rev, 2)::DECIMAL(18,2) AS revenue_to_date_usd,
    round(gp / nullif(rev, 0), 4)::DOUBLE AS gross_margin_pct,
    round(rev / nullif(hours, 0), 2)::DECIMAL(18,2) AS realized_bill_rate_usd
  FROM dim_project p JOIN f USING (project_id)
  JOIN dim_customer c ON c.customer_id = p.customer_id
  JOIN dim_region r ON r.region_id = p.region_id
)
SELECT * FROM m WHERE revenue_to_date_usd >= 100000
ORDER BY gross_margin_pct ASC NULLS LAST, project_id LIMIT 20
