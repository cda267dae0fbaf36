-- needs: detail
, lines AS (
  SELECT pnl_line, bool_or(statement_section = 'Revenue') AS is_revenue
  FROM dim_account WHERE pnl_line <> 'Depreciation & Amortization' GROUP BY pnl_line
), sums AS (
  SELECT pnl_line,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Actual'), 0) AS actual,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Budget'), 0) AS budget
  FROM detail WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
  GROUP BY pnl_line
), v AS (
  SELECT l.pnl_line, coalesce(actual, 0) AS actual, coalesce(budget, 0) AS budget,
    CASE WHEN is_revenue THEN coalesce(actual, 0) - coalesce(budget, 0)
         ELSE coalesce(budget, 0) - coalesce(actual, 0) END AS var
  FROM lines l LEFT JOIN sums s USING (pnl_line)
)
SELECT pnl_line, round(actual, 2)::DECIMAL(18,2) AS actual_ytd_usd,
  round(budget, 2)::DECIMAL(18,2) AS budget_ytd_usd,
  round(var, 2)::DECIMAL(18,2) AS favorable_variance_usd,
  round(var / nullif(budget, 0), 4)::DOUBLE AS favorable_variance_pct,
  CASE WHEN round(var, 2) >= 0 THEN 'Favorable' ELSE 'Unfavorable' END AS variance_status
FROM v ORDER BY abs(round(var, 2)) DESC, pnl_line
