SELECT * FROM (
SELECT 'dim_region' AS table_name, count(*)::BIGINT AS row_count, 7::INTEGER AS column_count FROM dim_region
UNION ALL
SELECT 'dim_department' AS table_name, count(*)::BIGINT AS row_count, 5::INTEGER AS column_count FROM dim_department
UNION ALL
SELECT 'dim_account' AS table_name, count(*)::BIGINT AS row_count, 9::INTEGER AS column_count FROM dim_account
UNION ALL
SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS row_count, 13::INTEGER AS column_count FROM dim_customer
UNION ALL
SELECT 'dim_project' AS table_name, count(*)::BIGINT AS row_count, 11::INTEGER AS column_count FROM dim_project
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, count(*)::BIGINT AS row_count, 10::INTEGER AS column_count FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_project_financials' AS table_name, count(*)::BIGINT AS row_count, 10::INTEGER AS column_count FROM fact_project_financials
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, count(*)::BIGINT AS row_count, 10::INTEGER AS column_count FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, count(*)::BIGINT AS row_count, 8::INTEGER AS column_count FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_invoice' AS table_name, count(*)::BIGINT AS row_count, 13::INTEGER AS column_count FROM fact_invoice
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, count(*)::BIGINT AS row_count, 15::INTEGER AS column_count FROM fact_gl_actuals
UNION ALL
SELECT 'fact_plan' AS table_name, count(*)::BIGINT AS row_count, 10::INTEGER AS column_count FROM fact_plan
) ORDER BY table_name
