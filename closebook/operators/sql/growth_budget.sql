-- needs: detail
, grid AS (
  SELECT m::DATE AS month_start, l.pnl_line, l.rate
  FROM generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) g(m),
       (VALUES ('Subscription Revenue', 0.18), ('Professional Services Revenue', 0.14)) l(pnl_line, rate)
), prior AS (
  SELECT (month_start + INTERVAL 12 MONTH)::DATE AS month_start, pnl_line, sum(amount_usd) AS amt
  FROM detail WHERE scenario = 'Actual' AND year(month_start) = 2025 GROUP BY ALL
)
SELECT g.month_start, g.pnl_line, round(coalesce(amt, 0), 2)::DECIMAL(18,2) AS prior_year_usd,
  g.rate::DOUBLE AS growth_rate, round(coalesce(amt, 0) * (1 + g.rate), 2)::DECIMAL(18,2) AS budget_usd
FROM grid g LEFT JOIN prior p USING (month_start, pnl_line)
