SELECT * FROM (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd, department_id, region_id, business_line, customer_id, project_id, vendor_id, posting_date, source_system, line_description) = 1
) WHERE month_start = DATE '2026-06-01'
