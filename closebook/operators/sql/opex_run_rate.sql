-- needs: detail
, s AS (
  SELECT department_name, pnl_line,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Actual' AND month_start BETWEEN DATE '2026-04-01' AND DATE '2026-06-01'), 0) AS recent,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Budget' AND month_start <= DATE '2026-06-01'), 0) AS bc,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Budget' AND month_start > DATE '2026-06-01'), 0) AS bo
  FROM detail
  WHERE statement_section = 'Operating Expense' AND year(month_start) = 2026
    AND scenario IN ('Actual', 'Budget')
  GROUP BY ALL
)
SELECT department_name, pnl_line, round(recent, 2)::DECIMAL(18,2) AS actual_recent_usd,
  round(recent * 1.0 / 3, 2)::DECIMAL(18,2) AS actual_run_rate_usd,
  round(bc * 1.0 / 6, 2)::DECIMAL(18,2) AS budget_closed_run_rate_usd,
  round(bo * 1.0 / 6, 2)::DECIMAL(18,2) AS budget_open_run_rate_usd,
  round(bo * 1.0 / 6 - recent * 1.0 / 3, 2)::DECIMAL(18,2) AS run_rate_gap_usd
FROM s
