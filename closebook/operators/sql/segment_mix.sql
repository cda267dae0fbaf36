-- needs: customer_revenue
, s AS (
  SELECT segment, sum(total_revenue_usd) AS rev,
    coalesce(sum(ending_arr_usd) FILTER (WHERE month_start = DATE '2026-06-01'), 0) AS arr,
    count(DISTINCT customer_id) AS n
  FROM customer_revenue_monthly WHERE month_start BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'
  GROUP BY segment
)
SELECT segment, round(rev, 2)::DECIMAL(18,2) AS revenue_usd,
  round(rev / nullif(sum(rev) OVER (), 0), 4)::DOUBLE AS revenue_share,
  round(arr, 2)::DECIMAL(18,2) AS closing_arr_usd,
  round(arr / nullif(sum(arr) OVER (), 0), 4)::DOUBLE AS arr_share, n::BIGINT AS customer_count
FROM s
