-- Declared metadata of each column (from the table contracts) with its NULL count.
SELECT 'dim_region' AS table_name, 1 AS column_order, 'region_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 2 AS column_order, 'region_name' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_name))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 3 AS column_order, 'primary_hub' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(primary_hub))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 4 AS column_order, 'country' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(country))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 5 AS column_order, 'currency' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(currency))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 6 AS column_order, 'salary_index' AS column_name, 'decimal(9,4)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(salary_index))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_region' AS table_name, 7 AS column_order, 'revenue_weight' AS column_name, 'decimal(9,4)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(revenue_weight))::BIGINT AS null_count FROM dim_region
UNION ALL
SELECT 'dim_department' AS table_name, 1 AS column_order, 'department_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(department_id))::BIGINT AS null_count FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 2 AS column_order, 'department_name' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(department_name))::BIGINT AS null_count FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 3 AS column_order, 'function_group' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(function_group))::BIGINT AS null_count FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 4 AS column_order, 'cost_center' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(cost_center))::BIGINT AS null_count FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 5 AS column_order, 'budget_owner' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(budget_owner))::BIGINT AS null_count FROM dim_department
UNION ALL
SELECT 'dim_account' AS table_name, 1 AS column_order, 'account_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(account_id))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 2 AS column_order, 'account_code' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(account_code))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 3 AS column_order, 'account_name' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(account_name))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 4 AS column_order, 'statement_section' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(statement_section))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 5 AS column_order, 'pnl_line' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(pnl_line))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 6 AS column_order, 'business_line' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(business_line))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 7 AS column_order, 'natural_balance' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(natural_balance))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 8 AS column_order, 'favorable_direction' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(favorable_direction))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 9 AS column_order, 'sort_order' AS column_name, 'int' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(sort_order))::BIGINT AS null_count FROM dim_account
UNION ALL
SELECT 'dim_customer' AS table_name, 1 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 2 AS column_order, 'customer_name' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(customer_name))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 3 AS column_order, 'industry' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(industry))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 4 AS column_order, 'segment' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(segment))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 5 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 6 AS column_order, 'contract_start_month' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(contract_start_month))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 7 AS column_order, 'renewal_month' AS column_name, 'int' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(renewal_month))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 8 AS column_order, 'billing_cadence' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(billing_cadence))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 9 AS column_order, 'payment_terms_days' AS column_name, 'int' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(payment_terms_days))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 10 AS column_order, 'credit_risk_tier' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(credit_risk_tier))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 11 AS column_order, 'initial_acv_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(initial_acv_usd))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 12 AS column_order, 'churn_month' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(churn_month))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 13 AS column_order, 'current_arr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(current_arr_usd))::BIGINT AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_project' AS table_name, 1 AS column_order, 'project_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(project_id))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 2 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 3 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 4 AS column_order, 'project_type' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(project_type))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 5 AS column_order, 'contract_type' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(contract_type))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 6 AS column_order, 'start_month' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(start_month))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 7 AS column_order, 'planned_end_month' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(planned_end_month))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 8 AS column_order, 'status' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(status))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 9 AS column_order, 'contract_value_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(contract_value_usd))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 10 AS column_order, 'blended_bill_rate_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(blended_bill_rate_usd))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 11 AS column_order, 'target_margin_pct' AS column_name, 'decimal(9,4)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(target_margin_pct))::BIGINT AS null_count FROM dim_project
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 1 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 2 AS column_order, 'month_start' AS column_name, 'date' AS data_type, TRUE AS is_required, 2::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 3 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 4 AS column_order, 'opening_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(opening_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 5 AS column_order, 'new_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(new_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 6 AS column_order, 'expansion_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(expansion_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 7 AS column_order, 'contraction_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(contraction_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 8 AS column_order, 'churn_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(churn_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 9 AS column_order, 'ending_mrr_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(ending_mrr_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 10 AS column_order, 'recognized_revenue_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(recognized_revenue_usd))::BIGINT AS null_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_project_financials' AS table_name, 1 AS column_order, 'project_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(project_id))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 2 AS column_order, 'month_start' AS column_name, 'date' AS data_type, TRUE AS is_required, 2::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 3 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 4 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 5 AS column_order, 'billable_hours' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(billable_hours))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 6 AS column_order, 'revenue_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(revenue_usd))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 7 AS column_order, 'direct_labor_cost_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(direct_labor_cost_usd))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 8 AS column_order, 'subcontractor_cost_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(subcontractor_cost_usd))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 9 AS column_order, 'travel_cost_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(travel_cost_usd))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_project_financials' AS table_name, 10 AS column_order, 'gross_profit_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(gross_profit_usd))::BIGINT AS null_count FROM fact_project_financials
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 1 AS column_order, 'employee_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(employee_id))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 2 AS column_order, 'month_start' AS column_name, 'date' AS data_type, TRUE AS is_required, 2::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 3 AS column_order, 'department_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(department_id))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 4 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 5 AS column_order, 'fte' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(fte))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 6 AS column_order, 'monthly_base_salary_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(monthly_base_salary_usd))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 7 AS column_order, 'bonus_accrual_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(bonus_accrual_usd))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 8 AS column_order, 'benefits_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(benefits_usd))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 9 AS column_order, 'payroll_taxes_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(payroll_taxes_usd))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 10 AS column_order, 'total_personnel_cost_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(total_personnel_cost_usd))::BIGINT AS null_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 1 AS column_order, 'employee_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(employee_id))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 2 AS column_order, 'month_start' AS column_name, 'date' AS data_type, TRUE AS is_required, 2::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 3 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 4 AS column_order, 'available_hours' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(available_hours))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 5 AS column_order, 'billable_hours' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(billable_hours))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 6 AS column_order, 'internal_hours' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(internal_hours))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 7 AS column_order, 'bench_hours' AS column_name, 'decimal(9,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(bench_hours))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 8 AS column_order, 'utilization_rate' AS column_name, 'decimal(9,4)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(utilization_rate))::BIGINT AS null_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_invoice' AS table_name, 1 AS column_order, 'invoice_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(invoice_id))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 2 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 3 AS column_order, 'project_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(project_id))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 4 AS column_order, 'invoice_type' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(invoice_type))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 5 AS column_order, 'issue_date' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(issue_date))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 6 AS column_order, 'due_date' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(due_date))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 7 AS column_order, 'paid_date' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(paid_date))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 8 AS column_order, 'days_to_pay' AS column_name, 'int' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(days_to_pay))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 9 AS column_order, 'invoice_status' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(invoice_status))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 10 AS column_order, 'as_of_date' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(as_of_date))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 11 AS column_order, 'invoice_amount_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(invoice_amount_usd))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 12 AS column_order, 'amount_paid_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(amount_paid_usd))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 13 AS column_order, 'outstanding_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(outstanding_usd))::BIGINT AS null_count FROM fact_invoice
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 1 AS column_order, 'gl_line_id' AS column_name, 'bigint' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(gl_line_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 2 AS column_order, 'journal_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(journal_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 3 AS column_order, 'month_start' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 4 AS column_order, 'posting_date' AS column_name, 'date' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(posting_date))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 5 AS column_order, 'account_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(account_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 6 AS column_order, 'department_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(department_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 7 AS column_order, 'region_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 8 AS column_order, 'business_line' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(business_line))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 9 AS column_order, 'customer_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(customer_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 10 AS column_order, 'project_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(project_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 11 AS column_order, 'vendor_id' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(vendor_id))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 12 AS column_order, 'amount_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(amount_usd))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 13 AS column_order, 'line_description' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(line_description))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 14 AS column_order, 'source_system' AS column_name, 'string' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(source_system))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 15 AS column_order, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(loaded_at))::BIGINT AS null_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_plan' AS table_name, 1 AS column_order, 'plan_line_id' AS column_name, 'bigint' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(plan_line_id))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 2 AS column_order, 'plan_scenario' AS column_name, 'string' AS data_type, TRUE AS is_required, 1::INTEGER AS primary_key_order, (count(*) - count(plan_scenario))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 3 AS column_order, 'plan_version' AS column_name, 'string' AS data_type, TRUE AS is_required, 2::INTEGER AS primary_key_order, (count(*) - count(plan_version))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 4 AS column_order, 'month_start' AS column_name, 'date' AS data_type, TRUE AS is_required, 3::INTEGER AS primary_key_order, (count(*) - count(month_start))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 5 AS column_order, 'account_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 4::INTEGER AS primary_key_order, (count(*) - count(account_id))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 6 AS column_order, 'department_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 5::INTEGER AS primary_key_order, (count(*) - count(department_id))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 7 AS column_order, 'region_id' AS column_name, 'string' AS data_type, TRUE AS is_required, 6::INTEGER AS primary_key_order, (count(*) - count(region_id))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 8 AS column_order, 'business_line' AS column_name, 'string' AS data_type, TRUE AS is_required, 7::INTEGER AS primary_key_order, (count(*) - count(business_line))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 9 AS column_order, 'amount_usd' AS column_name, 'decimal(18,2)' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(amount_usd))::BIGINT AS null_count FROM fact_plan
UNION ALL
SELECT 'fact_plan' AS table_name, 10 AS column_order, 'submitted_at' AS column_name, 'timestamp_ntz' AS data_type, FALSE AS is_required, NULL::INTEGER AS primary_key_order, (count(*) - count(submitted_at))::BIGINT AS null_count FROM fact_plan
