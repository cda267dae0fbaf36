WITH invoices AS (
  SELECT DISTINCT ON (invoice_id) project_id, invoice_amount_usd FROM fact_invoice WHERE invoice_type = 'Professional Services'
), billed AS (SELECT project_id, sum(invoice_amount_usd) AS billed FROM invoices GROUP BY 1),
earned AS (SELECT project_id, sum(revenue_usd) AS earned FROM fact_project_financials GROUP BY 1),
gaps AS (
  SELECT coalesce(e.project_id, b.project_id) AS project_id, coalesce(earned, 0) AS earned, coalesce(billed, 0) AS billed
  FROM earned e FULL JOIN billed b ON e.project_id IS NOT DISTINCT FROM b.project_id
)
SELECT g.project_id, customer_name, earned::DECIMAL(18,2) AS earned_usd, billed::DECIMAL(18,2) AS billed_usd,
  (earned - billed)::DECIMAL(18,2) AS unbilled_usd,
  CASE WHEN earned > billed THEN (
    SELECT min(m.month_start) FROM (SELECT DISTINCT month_start FROM fact_project_financials f WHERE f.project_id = g.project_id) m
    WHERE (SELECT sum(revenue_usd) FROM fact_project_financials f
           WHERE f.project_id = g.project_id AND f.month_start <= m.month_start) > g.billed) END AS oldest_unbilled_month
FROM gaps g LEFT JOIN dim_project p ON p.project_id = g.project_id LEFT JOIN dim_customer c ON c.customer_id = p.customer_id
WHERE earned <> billed
