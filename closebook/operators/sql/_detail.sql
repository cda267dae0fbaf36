-- Shared prelude: ledger lines once per gl_line_id (earliest loaded_at), stacked
-- with the Budget and Q2 Forecast plan rows and joined to the three dimensions.
ledger AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd, department_id, region_id, business_line, customer_id, project_id) = 1
),
facts AS (
  SELECT month_start, 'Actual' AS scenario, account_id, department_id, region_id,
         business_line, customer_id, project_id, amount_usd
  FROM ledger
  UNION ALL
  SELECT month_start, plan_scenario, account_id, department_id, region_id,
         business_line, '', '', amount_usd
  FROM fact_plan WHERE plan_scenario IN ('Budget', 'Q2 Forecast')
),
detail AS (
  SELECT f.month_start, f.scenario, a.account_id, a.account_code, a.account_name,
         a.statement_section, a.pnl_line, a.sort_order, d.department_id, d.department_name,
         d.function_group, r.region_id, r.region_name, f.business_line, f.customer_id,
         f.project_id, f.amount_usd
  FROM facts f
  JOIN dim_account a ON a.account_id = f.account_id
  JOIN dim_department d ON d.department_id = f.department_id
  JOIN dim_region r ON r.region_id = f.region_id
),
pnl_sums AS (
  SELECT month_start, scenario,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Subscription Revenue'), 0) AS sub,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Professional Services Revenue'), 0) AS svc,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Revenue'), 0) AS rev,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Cost of Subscription'), 0) AS cos_sub,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Cost of Services'), 0) AS cos_svc,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Cost of Revenue'), 0) AS cor,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Sales & Marketing'), 0) AS sm,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Research & Development'), 0) AS rd,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'General & Administrative'), 0) AS ga,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Operating Expense'), 0) AS opex,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Depreciation & Amortization'), 0) AS da_line,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'D&A'), 0) AS da
  FROM detail GROUP BY month_start, scenario
),
monthly_pnl AS (
  SELECT month_start, scenario,
    round(sub, 2)::DECIMAL(18,2) AS subscription_revenue_usd,
    round(svc, 2)::DECIMAL(18,2) AS services_revenue_usd,
    round(rev, 2)::DECIMAL(18,2) AS total_revenue_usd,
    round(cos_sub, 2)::DECIMAL(18,2) AS cost_of_subscription_usd,
    round(cos_svc, 2)::DECIMAL(18,2) AS cost_of_services_usd,
    round(rev - cor, 2)::DECIMAL(18,2) AS gross_profit_usd,
    round((rev - cor) / nullif(rev, 0), 4)::DOUBLE AS gross_margin_pct,
    round(sm, 2)::DECIMAL(18,2) AS sales_marketing_usd,
    round(rd, 2)::DECIMAL(18,2) AS research_development_usd,
    round(ga, 2)::DECIMAL(18,2) AS general_administrative_usd,
    round(rev - cor - opex, 2)::DECIMAL(18,2) AS adjusted_ebitda_usd,
    round((rev - cor - opex) / nullif(rev, 0), 4)::DOUBLE AS adjusted_ebitda_margin_pct,
    round(da_line, 2)::DECIMAL(18,2) AS depreciation_amortization_usd,
    round(rev - cor - opex - da, 2)::DECIMAL(18,2) AS operating_income_usd
  FROM pnl_sums
)
