-- needs: customer_revenue
, ttm AS (
  SELECT customer_id, sum(total_revenue_usd) AS rev FROM customer_revenue_monthly
  WHERE month_start BETWEEN DATE '2025-07-01' AND DATE '2026-06-01' GROUP BY customer_id
), ranked AS (
  SELECT *, sum(rev) OVER () AS total,
    row_number() OVER (ORDER BY rev DESC, customer_id) AS revenue_rank FROM ttm
)
SELECT revenue_rank::BIGINT AS revenue_rank, r.customer_id, c.customer_name, c.segment,
  round(rev, 2)::DECIMAL(18,2) AS revenue_ttm_usd,
  round(rev / nullif(total, 0), 4)::DOUBLE AS revenue_share
FROM ranked r JOIN dim_customer c USING (customer_id)
WHERE revenue_rank <= 15 ORDER BY revenue_rank
