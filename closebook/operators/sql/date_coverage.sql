-- Generated per date column of the twelve source tables.
WITH s AS (
SELECT 'dim_customer' AS table_name, 'contract_start_month' AS column_name,
  min(date_trunc('month', contract_start_month))::DATE AS first_month, max(date_trunc('month', contract_start_month))::DATE AS last_month,
  count(DISTINCT date_trunc('month', contract_start_month))::BIGINT AS distinct_months
FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'churn_month' AS column_name,
  min(date_trunc('month', churn_month))::DATE AS first_month, max(date_trunc('month', churn_month))::DATE AS last_month,
  count(DISTINCT date_trunc('month', churn_month))::BIGINT AS distinct_months
FROM dim_customer
UNION ALL
SELECT 'dim_project' AS table_name, 'start_month' AS column_name,
  min(date_trunc('month', start_month))::DATE AS first_month, max(date_trunc('month', start_month))::DATE AS last_month,
  count(DISTINCT date_trunc('month', start_month))::BIGINT AS distinct_months
FROM dim_project
UNION ALL
SELECT 'dim_project' AS table_name, 'planned_end_month' AS column_name,
  min(date_trunc('month', planned_end_month))::DATE AS first_month, max(date_trunc('month', planned_end_month))::DATE AS last_month,
  count(DISTINCT date_trunc('month', planned_end_month))::BIGINT AS distinct_months
FROM dim_project
UNION ALL
SELECT 'fact_subscription_mrr' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_subscription_mrr
UNION ALL
SELECT 'fact_project_financials' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_project_financials
UNION ALL
SELECT 'fact_headcount_monthly' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_headcount_monthly
UNION ALL
SELECT 'fact_utilization_monthly' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_utilization_monthly
UNION ALL
SELECT 'fact_invoice' AS table_name, 'issue_date' AS column_name,
  min(date_trunc('month', issue_date))::DATE AS first_month, max(date_trunc('month', issue_date))::DATE AS last_month,
  count(DISTINCT date_trunc('month', issue_date))::BIGINT AS distinct_months
FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 'due_date' AS column_name,
  min(date_trunc('month', due_date))::DATE AS first_month, max(date_trunc('month', due_date))::DATE AS last_month,
  count(DISTINCT date_trunc('month', due_date))::BIGINT AS distinct_months
FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 'paid_date' AS column_name,
  min(date_trunc('month', paid_date))::DATE AS first_month, max(date_trunc('month', paid_date))::DATE AS last_month,
  count(DISTINCT date_trunc('month', paid_date))::BIGINT AS distinct_months
FROM fact_invoice
UNION ALL
SELECT 'fact_invoice' AS table_name, 'as_of_date' AS column_name,
  min(date_trunc('month', as_of_date))::DATE AS first_month, max(date_trunc('month', as_of_date))::DATE AS last_month,
  count(DISTINCT date_trunc('month', as_of_date))::BIGINT AS distinct_months
FROM fact_invoice
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_gl_actuals
UNION ALL
SELECT 'fact_gl_actuals' AS table_name, 'posting_date' AS column_name,
  min(date_trunc('month', posting_date))::DATE AS first_month, max(date_trunc('month', posting_date))::DATE AS last_month,
  count(DISTINCT date_trunc('month', posting_date))::BIGINT AS distinct_months
FROM fact_gl_actuals
UNION ALL
SELECT 'fact_plan' AS table_name, 'month_start' AS column_name,
  min(date_trunc('month', month_start))::DATE AS first_month, max(date_trunc('month', month_start))::DATE AS last_month,
  count(DISTINCT date_trunc('month', month_start))::BIGINT AS distinct_months
FROM fact_plan
)
SELECT table_name, column_name, first_month, last_month, distinct_months,
  coalesce(datediff('month', first_month, last_month) + 1 - distinct_months, 0)::BIGINT AS missing_months
FROM s
