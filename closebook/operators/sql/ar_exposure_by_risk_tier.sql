WITH a AS (
  SELECT i.outstanding_usd, c.credit_risk_tier,
         CASE WHEN i.as_of_date - i.due_date <= 0 THEN 'Current' ELSE 'Past due' END AS bucket
  FROM fact_invoice i
  JOIN dim_customer c ON c.customer_id = i.customer_id
  JOIN dim_region r ON r.region_id = c.region_id
  WHERE i.outstanding_usd > 0
)
SELECT credit_risk_tier, count(*)::BIGINT AS open_invoices,
  round(sum(outstanding_usd), 2)::DECIMAL(18,2) AS open_ar_usd,
  round(coalesce(sum(outstanding_usd) FILTER (WHERE bucket <> 'Current'), 0), 2)::DECIMAL(18,2) AS past_due_usd,
  round(coalesce(sum(outstanding_usd) FILTER (WHERE bucket <> 'Current'), 0) / nullif(sum(outstanding_usd), 0), 4)::DOUBLE AS past_due_share
FROM a GROUP BY credit_risk_tier
