-- needs: detail
, s AS (
  SELECT month_start, pnl_line,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Actual'), 0) AS a,
    coalesce(sum(amount_usd) FILTER (WHERE scenario = 'Q2 Forecast'), 0) AS f
  FROM detail WHERE scenario IN ('Actual', 'Q2 Forecast')
    AND month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
  GROUP BY ALL
)
SELECT month_start, pnl_line, round(a, 2)::DECIMAL(18,2) AS actual_usd, round(f, 2)::DECIMAL(18,2) AS forecast_usd,
  round(f - a, 2)::DECIMAL(18,2) AS difference_usd, round((f - a) / nullif(a, 0), 4)::DOUBLE AS difference_pct
FROM s
