-- needs: detail
, t AS (
  SELECT m.measure_name,
    coalesce(sum(CASE m.measure_name WHEN 'total_revenue_usd' THEN total_revenue_usd ELSE adjusted_ebitda_usd END)
             FILTER (WHERE scenario = 'Q2 Forecast'), 0) AS fc,
    coalesce(sum(CASE m.measure_name WHEN 'total_revenue_usd' THEN total_revenue_usd ELSE adjusted_ebitda_usd END)
             FILTER (WHERE scenario = 'Budget'), 0) AS bud
  FROM (VALUES ('total_revenue_usd'), ('adjusted_ebitda_usd')) m(measure_name)
  LEFT JOIN monthly_pnl p ON year(p.month_start) = 2026
  GROUP BY m.measure_name
)
SELECT measure_name, fc::DECIMAL(18,2) AS forecast_usd, bud::DECIMAL(18,2) AS budget_usd,
  (fc - bud)::DECIMAL(18,2) AS variance_usd, round((fc - bud) / nullif(bud, 0), 4)::DOUBLE AS variance_pct
FROM t
