SELECT * FROM (
SELECT 'dim_region' AS table_name,
  (SELECT count(*) FROM dim_region)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM dim_region WHERE region_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM dim_region WHERE FALSE)::BIGINT AS orphan_rows
UNION ALL
SELECT 'dim_department' AS table_name,
  (SELECT count(*) FROM dim_department)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM dim_department WHERE department_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM dim_department WHERE FALSE)::BIGINT AS orphan_rows
UNION ALL
SELECT 'dim_account' AS table_name,
  (SELECT count(*) FROM dim_account)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM dim_account WHERE account_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM dim_account WHERE FALSE)::BIGINT AS orphan_rows
UNION ALL
SELECT 'dim_customer' AS table_name,
  (SELECT count(*) FROM dim_customer)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM dim_customer WHERE (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'dim_project' AS table_name,
  (SELECT count(*) FROM dim_project)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT project_id FROM dim_project WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM dim_project WHERE project_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM dim_project WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name,
  (SELECT count(*) FROM fact_subscription_mrr)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT customer_id, month_start FROM fact_subscription_mrr WHERE customer_id IS NOT NULL AND month_start IS NOT NULL GROUP BY customer_id, month_start HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_subscription_mrr WHERE customer_id IS NULL OR month_start IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_subscription_mrr WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_project_financials' AS table_name,
  (SELECT count(*) FROM fact_project_financials)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT project_id, month_start FROM fact_project_financials WHERE project_id IS NOT NULL AND month_start IS NOT NULL GROUP BY project_id, month_start HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_project_financials WHERE project_id IS NULL OR month_start IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_project_financials WHERE (project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM dim_project WHERE project_id IS NOT NULL)) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name,
  (SELECT count(*) FROM fact_headcount_monthly)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT employee_id, month_start FROM fact_headcount_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL GROUP BY employee_id, month_start HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_headcount_monthly WHERE employee_id IS NULL OR month_start IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_headcount_monthly WHERE (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name,
  (SELECT count(*) FROM fact_utilization_monthly)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT employee_id, month_start FROM fact_utilization_monthly WHERE employee_id IS NOT NULL AND month_start IS NOT NULL GROUP BY employee_id, month_start HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_utilization_monthly WHERE employee_id IS NULL OR month_start IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_utilization_monthly WHERE (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_invoice' AS table_name,
  (SELECT count(*) FROM fact_invoice)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT invoice_id FROM fact_invoice WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_invoice WHERE invoice_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_invoice WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR (project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM dim_project WHERE project_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_gl_actuals' AS table_name,
  (SELECT count(*) FROM fact_gl_actuals)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT gl_line_id FROM fact_gl_actuals WHERE gl_line_id IS NOT NULL GROUP BY gl_line_id HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_gl_actuals WHERE gl_line_id IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_gl_actuals WHERE (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL)) OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR (project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM dim_project WHERE project_id IS NOT NULL)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'fact_plan' AS table_name,
  (SELECT count(*) FROM fact_plan)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT plan_scenario, plan_version, month_start, account_id, department_id, region_id, business_line FROM fact_plan WHERE plan_scenario IS NOT NULL AND plan_version IS NOT NULL AND month_start IS NOT NULL AND account_id IS NOT NULL AND department_id IS NOT NULL AND region_id IS NOT NULL AND business_line IS NOT NULL GROUP BY plan_scenario, plan_version, month_start, account_id, department_id, region_id, business_line HAVING count(*) > 1))::BIGINT AS duplicate_key_groups,
  (SELECT count(*) FROM fact_plan WHERE plan_scenario IS NULL OR plan_version IS NULL OR month_start IS NULL OR account_id IS NULL OR department_id IS NULL OR region_id IS NULL OR business_line IS NULL)::BIGINT AS null_key_rows,
  (SELECT count(*) FROM fact_plan WHERE (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL)) OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL)) OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)))::BIGINT AS orphan_rows
) ORDER BY table_name
