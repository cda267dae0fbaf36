SELECT 'dim_region' AS table_name, 'region_id' AS declared_primary_key,
  (SELECT count(*) FROM (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_groups,
  (SELECT count(*) FROM dim_region WHERE region_id IS NULL)::BIGINT AS null_key_rows
UNION ALL SELECT 'dim_department', 'department_id',
  (SELECT count(*) FROM (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM dim_department WHERE department_id IS NULL)
UNION ALL SELECT 'dim_account', 'account_id',
  (SELECT count(*) FROM (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM dim_account WHERE account_id IS NULL)
UNION ALL SELECT 'dim_customer', 'customer_id',
  (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL)
UNION ALL SELECT 'dim_project', 'project_id',
  (SELECT count(*) FROM (SELECT project_id FROM dim_project WHERE project_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM dim_project WHERE project_id IS NULL)
UNION ALL SELECT 'fact_subscription_mrr', 'customer_id, month_start',
  (SELECT count(*) FROM (SELECT 1 FROM fact_subscription_mrr WHERE customer_id IS NOT NULL AND month_start IS NOT NULL GROUP BY customer_id, month_start HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_subscription_mrr WHERE customer_id IS NULL OR month_start IS NULL)
UNION ALL SELECT 'fact_project_financials', 'project_id, month_start',
  (SELECT count(*) FROM (SELECT 1 FROM fact_project_financials WHERE project_id IS NOT NULL AND month_start IS NOT NULL GROUP BY project_id, month_start HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_project_financials WHERE project_id IS NULL OR month_start IS NULL)
UNION ALL SELECT 'fact_headcount_monthly', 'employee_id, month_start',
  (SELECT count(*) FROM (SELECT 1 FROM fact_headcount_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL GROUP BY employee_id, month_start HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_headcount_monthly WHERE employee_id IS NULL OR month_start IS NULL)
UNION ALL SELECT 'fact_utilization_monthly', 'employee_id, month_start',
  (SELECT count(*) FROM (SELECT 1 FROM fact_utilization_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL GROUP BY employee_id, month_start HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_utilization_monthly WHERE employee_id IS NULL OR month_start IS NULL)
UNION ALL SELECT 'fact_invoice', 'invoice_id',
  (SELECT count(*) FROM (SELECT invoice_id FROM fact_invoice WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_invoice WHERE invoice_id IS NULL)
UNION ALL SELECT 'fact_gl_actuals', 'gl_line_id',
  (SELECT count(*) FROM (SELECT gl_line_id FROM fact_gl_actuals WHERE gl_line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_gl_actuals WHERE gl_line_id IS NULL)
UNION ALL SELECT 'fact_plan', 'plan_scenario, plan_version, month_start, account_id, department_id, region_id, business_line',
  (SELECT count(*) FROM (SELECT 1 FROM fact_plan WHERE plan_scenario IS NOT NULL AND plan_version IS NOT NULL AND month_start IS NOT NULL AND account_id IS NOT NULL AND department_id IS NOT NULL AND region_id IS NOT NULL AND business_line IS NOT NULL GROUP BY plan_scenario, plan_version, month_start, account_id, department_id, region_id, business_line HAVING count(*) > 1)),
  (SELECT count(*) FROM fact_plan WHERE plan_scenario IS NULL OR plan_version IS NULL OR month_start IS NULL OR account_id IS NULL OR department_id IS NULL OR region_id IS NULL OR business_line IS NULL)
