-- needs: customer_revenue
, s AS (
  SELECT segment,
    coalesce(sum(total_revenue_usd) FILTER (WHERE month_start BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'), 0) AS p,
    coalesce(sum(total_revenue_usd) FILTER (WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS c,
    coalesce(sum(subscription_revenue_usd) FILTER (WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS cs,
    coalesce(sum(services_revenue_usd) FILTER (WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'), 0) AS cv
  FROM customer_revenue_monthly
  WHERE month_start BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
     OR month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
  GROUP BY segment
)
SELECT segment, p::DECIMAL(18,2) AS h1_2025_revenue_usd, c::DECIMAL(18,2) AS h1_2026_revenue_usd,
  (c - p)::DECIMAL(18,2) AS change_usd, round((c - p) / nullif(p, 0), 4)::DOUBLE AS change_pct,
  cs::DECIMAL(18,2) AS h1_2026_subscription_usd, cv::DECIMAL(18,2) AS h1_2026_services_usd
FROM s
