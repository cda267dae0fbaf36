WITH inv AS (SELECT DISTINCT * FROM fact_invoice),
paid AS (SELECT * FROM inv WHERE invoice_amount_usd > 0 AND days_to_pay IS NOT NULL),
dated AS (
  SELECT outstanding_usd,
         issue_date + coalesce((SELECT round(avg(days_to_pay)) FROM paid p WHERE p.customer_id = i.customer_id),
                               (SELECT round(avg(days_to_pay)) FROM paid), 0)::INT AS usual_date
  FROM inv i WHERE outstanding_usd > 0
)
SELECT date_trunc('month', greatest(usual_date, DATE '2026-07-01'))::DATE AS month_start,
       count(*) AS invoice_count,
       sum(outstanding_usd)::DECIMAL(18,2) AS expected_usd,
       coalesce(sum(outstanding_usd) FILTER (usual_date < DATE '2026-07-01'), 0)::DECIMAL(18,2) AS past_usual_date_usd
FROM dated GROUP BY 1
