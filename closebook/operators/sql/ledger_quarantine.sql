WITH lines AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd,
    department_id, region_id, business_line, customer_id, project_id, vendor_id, posting_date, source_system, line_description) = 1
)
SELECT gl_line_id, month_start, account_id, department_id, region_id, amount_usd,
       concat_ws(',', CASE WHEN account_id IS NULL OR account_id NOT IN (SELECT account_id FROM dim_account) THEN 'account' END,
                 CASE WHEN department_id IS NULL OR department_id NOT IN (SELECT department_id FROM dim_department) THEN 'department' END,
                 CASE WHEN region_id IS NULL OR region_id NOT IN (SELECT region_id FROM dim_region) THEN 'region' END) AS reasons
FROM lines WHERE reasons <> ''
