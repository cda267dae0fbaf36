WITH lines AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd,
    department_id, region_id, business_line, customer_id, project_id, vendor_id, posting_date, source_system, line_description) = 1
), spend AS (SELECT * FROM lines WHERE vendor_id IS NOT NULL AND amount_usd > 0)
SELECT b.gl_line_id, b.vendor_id, b.posting_date, b.amount_usd, a.gl_line_id AS earlier_gl_line_id,
  a.posting_date AS earlier_posting_date, a.amount_usd AS earlier_amount_usd
FROM spend b JOIN spend a ON a.vendor_id = b.vendor_id AND a.account_id = b.account_id AND a.department_id = b.department_id
  AND a.region_id IS NOT DISTINCT FROM b.region_id AND abs(a.amount_usd - b.amount_usd) <= 0.05
  AND (a.posting_date, a.gl_line_id) < (b.posting_date, b.gl_line_id) AND b.posting_date - a.posting_date <= 30
QUALIFY row_number() OVER (PARTITION BY b.gl_line_id ORDER BY a.posting_date DESC, a.gl_line_id DESC) = 1
