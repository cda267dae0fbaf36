-- needs: detail
, source AS (
  SELECT 'Subscription revenue ties to GL' AS check_name, month_start, customer_id AS entity_id,
    sum(recognized_revenue_usd) AS amount, count(*) AS n FROM fact_subscription_mrr GROUP BY ALL
  UNION ALL SELECT 'Services revenue ties to GL', month_start, project_id, sum(revenue_usd), count(*)
    FROM fact_project_financials GROUP BY ALL
  UNION ALL SELECT 'Services labor ties to payroll', month_start, region_id, sum(total_personnel_cost_usd), count(*)
    FROM fact_headcount_monthly WHERE department_id = 'D03' GROUP BY ALL
), once AS (
  SELECT 'Subscription revenue ties to GL' AS check_name, month_start, customer_id AS entity_id, sum(recognized_revenue_usd) AS amount
    FROM (SELECT DISTINCT * FROM fact_subscription_mrr) GROUP BY ALL
  UNION ALL SELECT 'Services revenue ties to GL', month_start, project_id, sum(revenue_usd)
    FROM (SELECT DISTINCT * FROM fact_project_financials) GROUP BY ALL
  UNION ALL SELECT 'Services labor ties to payroll', month_start, region_id, sum(total_personnel_cost_usd)
    FROM (SELECT DISTINCT * FROM fact_headcount_monthly WHERE department_id = 'D03') GROUP BY ALL
), posted AS (
  SELECT CASE account_id WHEN 'A4000' THEN 'Subscription revenue ties to GL' WHEN 'A5020' THEN 'Services labor ties to payroll'
      ELSE 'Services revenue ties to GL' END AS check_name, month_start,
    CASE account_id WHEN 'A4000' THEN customer_id WHEN 'A5020' THEN region_id ELSE project_id END AS entity_id,
    sum(amount_usd) AS amount, count(*) AS n
  FROM ledger WHERE account_id IN ('A4000', 'A4010', 'A4020', 'A5020') GROUP BY ALL
), both_sides AS (
  SELECT coalesce(s.check_name, p.check_name) AS check_name, coalesce(s.month_start, p.month_start) AS month_start,
    coalesce(s.entity_id, p.entity_id) AS entity_id, coalesce(s.n, 0) AS source_rows, coalesce(p.n, 0) AS ledger_lines,
    coalesce(s.amount, 0) AS source, coalesce(p.amount, 0) AS ledger
  FROM source s FULL JOIN posted p ON s.check_name = p.check_name AND s.month_start = p.month_start
    AND s.entity_id IS NOT DISTINCT FROM p.entity_id
)
SELECT b.check_name, b.month_start, b.entity_id, source_rows::BIGINT AS source_rows, ledger_lines::BIGINT AS ledger_lines,
  source::DECIMAL(18,2) AS source_usd, ledger::DECIMAL(18,2) AS ledger_usd, (source - ledger)::DECIMAL(18,2) AS difference_usd,
  CASE WHEN ledger_lines = 0 THEN 'No ledger lines' WHEN source_rows = 0 THEN 'No source rows'
    WHEN o.amount = ledger THEN 'Repeated source row' ELSE 'Amount differs' END AS cause
FROM both_sides b LEFT JOIN once o ON o.check_name = b.check_name AND o.month_start = b.month_start
  AND o.entity_id IS NOT DISTINCT FROM b.entity_id
WHERE source <> ledger
