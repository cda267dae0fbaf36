-- needs: detail
, lines AS (
  SELECT l.month_start, l.loaded_at, a.statement_section, l.amount_usd FROM ledger l
  JOIN dim_account a USING (account_id) JOIN dim_department USING (department_id) JOIN dim_region USING (region_id)
), reports AS (
  SELECT unnest(range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS report_month
), known AS (
  SELECT report_month, m.month_start,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Revenue'), 0) AS r,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Cost of Revenue'), 0) AS c,
    coalesce(sum(amount_usd) FILTER (WHERE statement_section = 'Operating Expense'), 0) AS o
  FROM reports JOIN (SELECT DISTINCT month_start FROM lines) m ON m.month_start <= report_month
  LEFT JOIN lines l ON l.month_start = m.month_start AND l.loaded_at < report_month + INTERVAL 1 MONTH + INTERVAL 12 DAY
  GROUP BY ALL
)
SELECT k.report_month, k.month_start, k.r::DECIMAL(18,2) AS total_revenue_usd, (k.r - k.c)::DECIMAL(18,2) AS gross_profit_usd,
  (k.r - k.c - k.o)::DECIMAL(18,2) AS adjusted_ebitda_usd,
  (k.r - p.r)::DECIMAL(18,2) AS revenue_restated_usd, (k.r - k.c - k.o - p.r + p.c + p.o)::DECIMAL(18,2) AS ebitda_restated_usd
FROM known k LEFT JOIN known p ON p.month_start = k.month_start AND p.report_month + INTERVAL 1 MONTH = k.report_month
