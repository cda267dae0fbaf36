WITH k AS (
  SELECT 'dim_region' AS table_name, region_id AS key_values FROM dim_region WHERE region_id IS NOT NULL
  UNION ALL SELECT 'dim_department', department_id FROM dim_department WHERE department_id IS NOT NULL
  UNION ALL SELECT 'dim_account', account_id FROM dim_account WHERE account_id IS NOT NULL
  UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'dim_project', project_id FROM dim_project WHERE project_id IS NOT NULL
  UNION ALL SELECT 'fact_subscription_mrr', customer_id || '|' || strftime(month_start, '%Y-%m-%d') FROM fact_subscription_mrr WHERE customer_id IS NOT NULL AND month_start IS NOT NULL
  UNION ALL SELECT 'fact_project_financials', project_id || '|' || strftime(month_start, '%Y-%m-%d') FROM fact_project_financials WHERE project_id IS NOT NULL AND month_start IS NOT NULL
  UNION ALL SELECT 'fact_headcount_monthly', employee_id || '|' || strftime(month_start, '%Y-%m-%d') FROM fact_headcount_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL
  UNION ALL SELECT 'fact_utilization_monthly', employee_id || '|' || strftime(month_start, '%Y-%m-%d') FROM fact_utilization_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL
  UNION ALL SELECT 'fact_invoice', invoice_id FROM fact_invoice WHERE invoice_id IS NOT NULL
  UNION ALL SELECT 'fact_gl_actuals', gl_line_id::VARCHAR FROM fact_gl_actuals WHERE gl_line_id IS NOT NULL
  UNION ALL SELECT 'fact_plan', plan_scenario || '|' || plan_version || '|' || strftime(month_start, '%Y-%m-%d') || '|' || account_id || '|' || department_id || '|' || region_id || '|' || business_line
    FROM fact_plan WHERE plan_scenario IS NOT NULL AND plan_version IS NOT NULL AND month_start IS NOT NULL AND account_id IS NOT NULL AND department_id IS NOT NULL AND region_id IS NOT NULL AND business_line IS NOT NULL
)
SELECT table_name, key_values, count(*)::BIGINT AS duplicate_count FROM k GROUP BY ALL HAVING count(*) > 1
