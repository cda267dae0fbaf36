SELECT * FROM fact_invoice
WHERE invoice_amount_usd < 0 OR amount_paid_usd < 0 OR outstanding_usd < 0
   OR amount_paid_usd > invoice_amount_usd
