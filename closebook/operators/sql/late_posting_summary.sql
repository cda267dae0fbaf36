WITH ledger AS (
  SELECT * FROM fact_gl_actuals
  QUALIFY row_number() OVER (PARTITION BY gl_line_id ORDER BY loaded_at, journal_id, month_start, account_id, amount_usd, department_id, region_id, business_line, customer_id, project_id, vendor_id, posting_date) = 1
), l AS (SELECT *, (posting_date - last_day(month_start))::BIGINT AS days_late FROM ledger)
SELECT month_start, count(*)::BIGINT AS line_count,
  count(*) FILTER (WHERE days_late > 0)::BIGINT AS late_line_count,
  round(coalesce(sum(amount_usd) FILTER (WHERE days_late > 0), 0), 2)::DECIMAL(18,2) AS late_amount_usd,
  max(days_late) FILTER (WHERE days_late > 0) AS max_days_late,
  round(count(*) FILTER (WHERE days_late > 0) / count(*), 4)::DOUBLE AS late_line_share
FROM l GROUP BY month_start
