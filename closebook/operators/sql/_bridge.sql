-- Shared prelude: the monthly ARR bridge, each column summed on its own.
arr_bridge_monthly AS (
  SELECT month_start,
         round(sum(opening_mrr_usd) * 12, 2)::DECIMAL(18,2) AS opening_arr_usd,
         round(sum(new_mrr_usd) * 12, 2)::DECIMAL(18,2) AS new_arr_usd,
         round(sum(expansion_mrr_usd) * 12, 2)::DECIMAL(18,2) AS expansion_arr_usd,
         round(sum(contraction_mrr_usd) * 12, 2)::DECIMAL(18,2) AS contraction_arr_usd,
         round(sum(churn_mrr_usd) * 12, 2)::DECIMAL(18,2) AS churn_arr_usd,
         round(sum(ending_mrr_usd) * 12, 2)::DECIMAL(18,2) AS ending_arr_usd,
         count(*) FILTER (WHERE ending_mrr_usd > 0)::BIGINT AS active_customers
  FROM fact_subscription_mrr GROUP BY month_start
)
