-- Shared prelude: revenue per customer, month and region from either source.
crm_keys AS (
  SELECT month_start, customer_id, region_id,
         sum(recognized_revenue_usd) AS sub, 0::DECIMAL(38,2) AS svc, sum(ending_mrr_usd) AS ending
  FROM fact_subscription_mrr GROUP BY ALL
  UNION ALL
  SELECT month_start, customer_id, region_id, 0, sum(revenue_usd), 0
  FROM fact_project_financials GROUP BY ALL
),
customer_revenue_monthly AS (
  SELECT k.month_start, k.customer_id, c.customer_name, c.segment, c.industry, r.region_name,
         round(sum(k.sub), 2)::DECIMAL(18,2) AS subscription_revenue_usd,
         round(sum(k.svc), 2)::DECIMAL(18,2) AS services_revenue_usd,
         round(sum(k.sub) + sum(k.svc), 2)::DECIMAL(18,2) AS total_revenue_usd,
         round(sum(k.ending) * 12, 2)::DECIMAL(18,2) AS ending_arr_usd
  FROM crm_keys k
  JOIN dim_customer c ON c.customer_id = k.customer_id
  JOIN dim_region r ON r.region_id = k.region_id
  GROUP BY k.month_start, k.customer_id, c.customer_name, c.segment, c.industry, r.region_name, k.region_id
)
