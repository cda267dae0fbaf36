SELECT 'Region weights equal 1.0' AS check_name,
  abs(sum(revenue_weight) - 1)::DECIMAL(18,4) AS max_difference, 0.0001::DECIMAL(18,4) AS tolerance,
  (CASE WHEN abs(sum(revenue_weight) - 1) > 0.0001 THEN 1 ELSE 0 END)::BIGINT AS failing_rows
FROM dim_region
UNION ALL
SELECT 'MRR roll-forward', max(abs(ending_mrr_usd - (opening_mrr_usd + new_mrr_usd + expansion_mrr_usd - contraction_mrr_usd - churn_mrr_usd))),
  0.011, count(*) FILTER (WHERE abs(ending_mrr_usd - (opening_mrr_usd + new_mrr_usd + expansion_mrr_usd - contraction_mrr_usd - churn_mrr_usd)) > 0.011)
FROM fact_subscription_mrr
UNION ALL
SELECT 'invoice_outstanding_equation', max(abs(invoice_amount_usd - amount_paid_usd - outstanding_usd)), 0.01,
  count(*) FILTER (WHERE abs(invoice_amount_usd - amount_paid_usd - outstanding_usd) > 0.01)
FROM fact_invoice
UNION ALL
SELECT 'Headcount personnel-cost equation',
  max(abs(total_personnel_cost_usd - (monthly_base_salary_usd + bonus_accrual_usd + benefits_usd + payroll_taxes_usd))), 0.021,
  count(*) FILTER (WHERE abs(total_personnel_cost_usd - (monthly_base_salary_usd + bonus_accrual_usd + benefits_usd + payroll_taxes_usd)) > 0.021)
FROM fact_headcount_monthly
UNION ALL
SELECT 'Utilization hours equation', max(abs(available_hours - (billable_hours + internal_hours + bench_hours))), 0.11,
  count(*) FILTER (WHERE abs(available_hours - (billable_hours + internal_hours + bench_hours)) > 0.11)
FROM fact_utilization_monthly
UNION ALL
SELECT 'Project gross-profit equation',
  max(abs(gross_profit_usd - (revenue_usd - direct_labor_cost_usd - subcontractor_cost_usd - travel_cost_usd))), 0.021,
  count(*) FILTER (WHERE abs(gross_profit_usd - (revenue_usd - direct_labor_cost_usd - subcontractor_cost_usd - travel_cost_usd)) > 0.021)
FROM fact_project_financials
