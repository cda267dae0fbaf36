SELECT i.invoice_id, i.customer_id, i.issue_date, i.due_date, c.payment_terms_days,
  (i.issue_date + c.payment_terms_days)::DATE AS expected_due_date
FROM fact_invoice i JOIN dim_customer c USING (customer_id)
WHERE i.due_date IS NULL OR i.due_date <> (i.issue_date + c.payment_terms_days)::DATE
