WITH ledger AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd, department_id, region_id, business_line, customer_id, project_id, vendor_id) = 1
), s AS (
  SELECT month_start, vendor_id, sum(amount_usd) AS spend, count(*) AS n
  FROM ledger WHERE vendor_id IS NOT NULL GROUP BY ALL
)
SELECT month_start, vendor_id, round(spend, 2)::DECIMAL(18,2) AS spend_usd, n::BIGINT AS line_count,
  round(spend / nullif(sum(spend) OVER (PARTITION BY month_start), 0), 4)::DOUBLE AS share_of_month_spend
FROM s
