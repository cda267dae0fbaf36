WITH cells AS (
  SELECT plan_scenario, plan_version, month_start, account_id, department_id, region_id, business_line,
    count(*) AS n, sum(amount_usd) AS amount
  FROM fact_plan GROUP BY ALL
)
SELECT plan_scenario, plan_version, sum(n)::BIGINT AS row_count, count(DISTINCT month_start)::BIGINT AS distinct_months,
  min(month_start) AS first_month, max(month_start) AS last_month, round(sum(amount), 2)::DECIMAL(18,2) AS amount_usd,
  coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_grain_rows
FROM cells GROUP BY plan_scenario, plan_version
