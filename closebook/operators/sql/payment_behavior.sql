WITH paid AS (
  SELECT DISTINCT ON (invoice_id) * FROM fact_invoice
  WHERE paid_date IS NOT NULL AND days_to_pay IS NOT NULL
), j AS (SELECT p.*, c.segment FROM paid p JOIN dim_customer c USING (customer_id))
SELECT segment, invoice_type, count(*)::BIGINT AS paid_invoices,
  round(sum(days_to_pay)::DECIMAL(18,2) / count(*), 2)::DOUBLE AS avg_days_to_pay,
  max(days_to_pay)::INTEGER AS max_days_to_pay,
  round(count(*) FILTER (WHERE paid_date > due_date) / count(*), 4)::DOUBLE AS paid_late_share
FROM j GROUP BY segment, invoice_type
