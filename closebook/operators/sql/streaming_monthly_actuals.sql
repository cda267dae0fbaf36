WITH ledger AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd, department_id, region_id, business_line, customer_id, project_id, vendor_id, posting_date, source_system, line_description) = 1
)
SELECT month_start, account_id, sum(amount_usd)::DECIMAL(18,2) AS amount_usd,
  count(*)::BIGINT AS line_count, max(loaded_at) AS last_loaded_at
FROM ledger GROUP BY month_start, account_id
