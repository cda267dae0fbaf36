-- needs: detail
, periods AS (
  SELECT 'quarter' AS grain, year(month_start)::VARCHAR || ' Q' || quarter(month_start)::VARCHAR AS period_label, * FROM monthly_pnl
  UNION ALL
  SELECT 'half', year(month_start)::VARCHAR || CASE WHEN month(month_start) <= 6 THEN ' H1' ELSE ' H2' END, * FROM monthly_pnl
  UNION ALL
  SELECT 'year', 'FY' || year(month_start)::VARCHAR, * FROM monthly_pnl
)
SELECT grain, period_label, count(*)::BIGINT AS months, scenario,
  sum(subscription_revenue_usd)::DECIMAL(18,2) AS subscription_revenue_usd,
  sum(services_revenue_usd)::DECIMAL(18,2) AS services_revenue_usd,
  sum(total_revenue_usd)::DECIMAL(18,2) AS total_revenue_usd,
  sum(cost_of_subscription_usd)::DECIMAL(18,2) AS cost_of_subscription_usd,
  sum(cost_of_services_usd)::DECIMAL(18,2) AS cost_of_services_usd,
  sum(gross_profit_usd)::DECIMAL(18,2) AS gross_profit_usd,
  round(sum(gross_profit_usd) / nullif(sum(total_revenue_usd), 0), 4)::DOUBLE AS gross_margin_pct,
  sum(sales_marketing_usd)::DECIMAL(18,2) AS sales_marketing_usd,
  sum(research_development_usd)::DECIMAL(18,2) AS research_development_usd,
  sum(general_administrative_usd)::DECIMAL(18,2) AS general_administrative_usd,
  sum(adjusted_ebitda_usd)::DECIMAL(18,2) AS adjusted_ebitda_usd,
  round(sum(adjusted_ebitda_usd) / nullif(sum(total_revenue_usd), 0), 4)::DOUBLE AS adjusted_ebitda_margin_pct,
  sum(depreciation_amortization_usd)::DECIMAL(18,2) AS depreciation_amortization_usd,
  sum(operating_income_usd)::DECIMAL(18,2) AS operating_income_usd
FROM periods GROUP BY grain, period_label, scenario
