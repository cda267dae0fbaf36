-- needs: detail, bridge
, fte AS (SELECT month_start, sum(fte) AS fte FROM fact_headcount_monthly GROUP BY 1),
util AS (SELECT month_start, sum(billable_hours) AS b, sum(available_hours) AS a FROM fact_utilization_monthly GROUP BY 1),
kpi AS (
  SELECT p.month_start, a.ending_arr_usd, round(f.fte, 1)::DECIMAL(18,1) AS total_fte,
    round(u.b / nullif(u.a, 0), 4)::DOUBLE AS services_utilization_pct
  FROM monthly_pnl p JOIN arr_bridge_monthly a USING (month_start)
  LEFT JOIN fte f USING (month_start) LEFT JOIN util u USING (month_start)
  WHERE p.scenario = 'Actual' AND p.month_start = DATE '2026-06-01'
),
t AS (
  SELECT
    coalesce(sum(total_revenue_usd) FILTER (WHERE scenario = 'Actual' AND year(month_start) = 2025), 0) AS fy,
    coalesce(sum(subscription_revenue_usd) FILTER (WHERE scenario = 'Actual' AND year(month_start) = 2025), 0) AS fy_sub,
    coalesce(sum(total_revenue_usd) FILTER (WHERE scenario = 'Actual' AND month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS h1,
    coalesce(sum(total_revenue_usd) FILTER (WHERE scenario = 'Budget' AND month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS h1b,
    coalesce(sum(adjusted_ebitda_usd) FILTER (WHERE scenario = 'Actual' AND month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS h1e,
    coalesce(sum(total_revenue_usd) FILTER (WHERE scenario = 'Q2 Forecast' AND year(month_start) = 2026), 0) AS fc,
    coalesce(sum(total_revenue_usd) FILTER (WHERE scenario = 'Budget' AND year(month_start) = 2026), 0) AS bud
  FROM monthly_pnl
)
SELECT fy::DECIMAL(18,2) AS fy2025_revenue_usd, round(fy_sub / nullif(fy, 0), 4)::DOUBLE AS fy2025_subscription_share,
  h1::DECIMAL(18,2) AS h1_revenue_usd, (h1 - h1b)::DECIMAL(18,2) AS h1_revenue_vs_budget_usd,
  h1e::DECIMAL(18,2) AS h1_adjusted_ebitda_usd, round(h1e / nullif(h1, 0), 4)::DOUBLE AS h1_adjusted_ebitda_margin_pct,
  fc::DECIMAL(18,2) AS fy2026_forecast_revenue_usd, bud::DECIMAL(18,2) AS fy2026_budget_revenue_usd,
  (SELECT ending_arr_usd FROM kpi) AS ending_arr_usd, (SELECT total_fte FROM kpi) AS total_fte,
  (SELECT services_utilization_pct FROM kpi) AS services_utilization_pct
FROM t
