-- needs: detail
, d AS (SELECT * FROM detail WHERE scenario IN ('Actual', 'Budget') AND statement_section <> 'D&A'
        AND month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'),
cuts AS (
  SELECT 'business_line' AS dimension, business_line AS member_name, * FROM d
  UNION ALL SELECT 'region', region_name, * FROM d
  UNION ALL SELECT 'department', department_name, * FROM d
  UNION ALL SELECT 'account', account_id, * FROM d
), s AS (
  SELECT dimension, member_name, statement_section,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Actual'), 0) AS a,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Budget'), 0) AS b
  FROM cuts GROUP BY ALL
)
SELECT dimension, member_name, statement_section, round(a, 2)::DECIMAL(18,2) AS actual_ytd_usd,
  round(b, 2)::DECIMAL(18,2) AS budget_ytd_usd,
  round(CASE WHEN statement_section = 'Revenue' THEN a - b ELSE b - a END, 2)::DECIMAL(18,2) AS favorable_variance_usd,
  round(CASE WHEN statement_section = 'Revenue' THEN a - b ELSE b - a END / nullif(b, 0), 4)::DOUBLE AS favorable_variance_pct
FROM s
