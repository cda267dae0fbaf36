-- needs: detail, bridge
, fte AS (SELECT month_start, sum(fte) AS fte FROM fact_headcount_monthly GROUP BY 1),
util AS (SELECT month_start, sum(billable_hours) AS b, sum(available_hours) AS a
         FROM fact_utilization_monthly GROUP BY 1)
SELECT p.month_start, p.total_revenue_usd, p.gross_margin_pct, p.adjusted_ebitda_usd,
  p.adjusted_ebitda_margin_pct, a.ending_arr_usd, a.active_customers,
  round(f.fte, 1)::DECIMAL(18,1) AS total_fte,
  round(u.b / nullif(u.a, 0), 4)::DOUBLE AS services_utilization_pct
FROM monthly_pnl p JOIN arr_bridge_monthly a USING (month_start)
LEFT JOIN fte f USING (month_start) LEFT JOIN util u USING (month_start)
WHERE p.scenario = 'Actual'
