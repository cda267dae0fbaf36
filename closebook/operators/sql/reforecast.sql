-- needs: detail
, grid AS (
  SELECT m::DATE AS month_start, l.pnl_line, l.rate
  FROM generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) g(m),
       (VALUES ('Subscription Revenue', -0.045), ('Professional Services Revenue', -0.08)) l(pnl_line, rate)
), s AS (
  SELECT month_start, pnl_line,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Actual'), 0) AS a,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Budget'), 0) AS b
  FROM detail GROUP BY ALL
), j AS (
  SELECT g.month_start, g.pnl_line, g.month_start <= DATE '2026-06-01' AS closed,
    CASE WHEN g.month_start <= DATE '2026-06-01' THEN coalesce(a, 0) ELSE coalesce(b, 0) END AS base,
    CASE WHEN g.month_start <= DATE '2026-06-01' THEN 0 ELSE g.rate END AS adj
  FROM grid g LEFT JOIN s USING (month_start, pnl_line)
)
SELECT month_start, pnl_line, CASE WHEN closed THEN 'Actual' ELSE 'Budget' END AS base_source,
  round(base, 2)::DECIMAL(18,2) AS base_usd, adj::DOUBLE AS adjustment,
  round(base * (1 + adj), 2)::DECIMAL(18,2) AS forecast_usd
FROM j
