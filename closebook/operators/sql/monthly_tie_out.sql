WITH ledger AS (
  SELECT * FROM fact_gl_actuals QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd) = 1
), rows AS (
  SELECT 'Subscription revenue ties to GL' AS check_name, month_start, recognized_revenue_usd AS s, 0 AS l FROM fact_subscription_mrr
  UNION ALL SELECT 'Services revenue ties to GL', month_start, revenue_usd, 0 FROM fact_project_financials
  UNION ALL SELECT 'Services labor ties to payroll', month_start, total_personnel_cost_usd, 0 FROM fact_headcount_monthly WHERE department_id = 'D03'
  UNION ALL SELECT 'Subscription revenue ties to GL', month_start, 0, amount_usd FROM ledger WHERE account_id = 'A4000'
  UNION ALL SELECT 'Services revenue ties to GL', month_start, 0, amount_usd FROM ledger WHERE account_id IN ('A4010', 'A4020')
  UNION ALL SELECT 'Services labor ties to payroll', month_start, 0, amount_usd FROM ledger WHERE account_id = 'A5020'
), s AS (SELECT check_name, month_start, sum(s) AS s, sum(l) AS l FROM rows GROUP BY ALL)
SELECT check_name, month_start, round(s, 2)::DECIMAL(18,2) AS source_usd, round(l, 2)::DECIMAL(18,2) AS ledger_usd,
  round(s - l, 2)::DECIMAL(18,2) AS difference_usd,
  CASE WHEN abs(s - l) <= 0.05 THEN 'PASS' ELSE 'FAIL' END AS status
FROM s
