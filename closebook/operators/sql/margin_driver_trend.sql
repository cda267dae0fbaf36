-- needs: detail
, hosting AS (SELECT month_start, sum(amount_usd) AS h FROM detail
              WHERE scenario = 'Actual' AND account_id = 'A5000' GROUP BY 1),
util AS (SELECT month_start, sum(billable_hours) AS b, sum(available_hours) AS a FROM fact_utilization_monthly GROUP BY 1)
SELECT p.month_start,
  round((subscription_revenue_usd - cost_of_subscription_usd) / nullif(subscription_revenue_usd, 0), 4)::DOUBLE AS subscription_gross_margin_pct,
  round((services_revenue_usd - cost_of_services_usd) / nullif(services_revenue_usd, 0), 4)::DOUBLE AS services_gross_margin_pct,
  round(subscription_revenue_usd / nullif(total_revenue_usd, 0), 4)::DOUBLE AS subscription_revenue_share,
  round(coalesce(h, 0), 2)::DECIMAL(18,2) AS hosting_cost_usd,
  round(coalesce(h, 0) / nullif(subscription_revenue_usd, 0), 4)::DOUBLE AS hosting_cost_share,
  round(b / nullif(a, 0), 4)::DOUBLE AS services_utilization_pct
FROM monthly_pnl p LEFT JOIN hosting USING (month_start) LEFT JOIN util USING (month_start)
WHERE scenario = 'Actual'
