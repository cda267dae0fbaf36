SELECT * FROM (
  SELECT 'dim_region' AS table_name, count(*)::BIGINT AS row_count FROM dim_region
  UNION ALL SELECT 'dim_department', count(*) FROM dim_department
  UNION ALL SELECT 'dim_account', count(*) FROM dim_account
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_project', count(*) FROM dim_project
  UNION ALL SELECT 'fact_subscription_mrr', count(*) FROM fact_subscription_mrr
  UNION ALL SELECT 'fact_project_financials', count(*) FROM fact_project_financials
  UNION ALL SELECT 'fact_headcount_monthly', count(*) FROM fact_headcount_monthly
  UNION ALL SELECT 'fact_utilization_monthly', count(*) FROM fact_utilization_monthly
  UNION ALL SELECT 'fact_invoice', count(*) FROM fact_invoice
  UNION ALL SELECT 'fact_gl_actuals', count(*) FROM fact_gl_actuals
  UNION ALL SELECT 'fact_plan', count(*) FROM fact_plan
) ORDER BY table_name
