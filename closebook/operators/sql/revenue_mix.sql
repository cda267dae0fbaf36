-- needs: detail
SELECT year(month_start)::INTEGER AS calendar_year,
  sum(subscription_revenue_usd)::DECIMAL(18,2) AS subscription_revenue_usd,
  sum(services_revenue_usd)::DECIMAL(18,2) AS services_revenue_usd,
  sum(total_revenue_usd)::DECIMAL(18,2) AS total_revenue_usd,
  round(sum(subscription_revenue_usd) / nullif(sum(total_revenue_usd), 0), 4)::DOUBLE AS subscription_share,
  round(sum(services_revenue_usd) / nullif(sum(total_revenue_usd), 0), 4)::DOUBLE AS services_share
FROM monthly_pnl WHERE scenario = 'Actual' GROUP BY 1
