WITH used AS (
  SELECT 'dim_region' AS parent_table, region_id AS id FROM dim_customer
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM dim_project
  UNION ALL SELECT 'dim_customer' AS parent_table, customer_id AS id FROM dim_project
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_subscription_mrr
  UNION ALL SELECT 'dim_customer' AS parent_table, customer_id AS id FROM fact_subscription_mrr
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_project_financials
  UNION ALL SELECT 'dim_customer' AS parent_table, customer_id AS id FROM fact_project_financials
  UNION ALL SELECT 'dim_project' AS parent_table, project_id AS id FROM fact_project_financials
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_headcount_monthly
  UNION ALL SELECT 'dim_department' AS parent_table, department_id AS id FROM fact_headcount_monthly
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_utilization_monthly
  UNION ALL SELECT 'dim_customer' AS parent_table, customer_id AS id FROM fact_invoice
  UNION ALL SELECT 'dim_project' AS parent_table, project_id AS id FROM fact_invoice
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_gl_actuals
  UNION ALL SELECT 'dim_department' AS parent_table, department_id AS id FROM fact_gl_actuals
  UNION ALL SELECT 'dim_account' AS parent_table, account_id AS id FROM fact_gl_actuals
  UNION ALL SELECT 'dim_customer' AS parent_table, customer_id AS id FROM fact_gl_actuals
  UNION ALL SELECT 'dim_project' AS parent_table, project_id AS id FROM fact_gl_actuals
  UNION ALL SELECT 'dim_region' AS parent_table, region_id AS id FROM fact_plan
  UNION ALL SELECT 'dim_department' AS parent_table, department_id AS id FROM fact_plan
  UNION ALL SELECT 'dim_account' AS parent_table, account_id AS id FROM fact_plan
), parents AS (
  SELECT DISTINCT 'dim_account' AS parent_table, account_id AS id FROM dim_account
  UNION ALL SELECT DISTINCT 'dim_customer' AS parent_table, customer_id AS id FROM dim_customer
  UNION ALL SELECT DISTINCT 'dim_department' AS parent_table, department_id AS id FROM dim_department
  UNION ALL SELECT DISTINCT 'dim_project' AS parent_table, project_id AS id FROM dim_project
  UNION ALL SELECT DISTINCT 'dim_region' AS parent_table, region_id AS id FROM dim_region
), missing AS (
  SELECT parent_table, id, count(*) AS n FROM used WHERE id IS NOT NULL AND (parent_table, id) NOT IN (
    SELECT (parent_table, id) FROM parents WHERE id IS NOT NULL) GROUP BY ALL
), near AS (
  SELECT m.parent_table, m.id, p.id AS candidate, levenshtein(lower(trim(m.id)), lower(trim(p.id))) AS distance
  FROM missing m JOIN parents p ON p.parent_table = m.parent_table
  WHERE levenshtein(lower(trim(m.id)), lower(trim(p.id))) <= 2
), closest AS (
  SELECT parent_table, id, distance, count(*) AS ids, min(candidate) AS candidate FROM near GROUP BY parent_table, id, distance
  QUALIFY row_number() OVER (PARTITION BY parent_table, id ORDER BY distance) = 1
)
SELECT parent_table, m.id AS unresolved_id, n AS row_count, CASE WHEN ids = 1 THEN candidate END AS suggested_id,
  distance::INT AS edit_distance, coalesce(ids, 0) AS candidate_count
FROM missing m LEFT JOIN closest USING (parent_table, id)
