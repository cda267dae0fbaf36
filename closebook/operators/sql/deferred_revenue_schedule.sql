WITH inv AS (
  SELECT DISTINCT i.invoice_id, date_trunc('month', i.issue_date)::DATE AS issued,
         (i.invoice_amount_usd * 100)::BIGINT AS cents,
         CASE c.billing_cadence WHEN 'Annual' THEN 12 WHEN 'Quarterly' THEN 3 ELSE 1 END AS n
  FROM fact_invoice i JOIN dim_customer c USING (customer_id) WHERE i.invoice_type = 'Subscription'
),
months AS (
  SELECT unnest(generate_series(min(issued), max(issued + to_months(n - 1)), INTERVAL 1 MONTH))::DATE AS m FROM inv
),
-- What is earned by the end of each month, per invoice, in whole cents rounded half away from zero.
standing AS (
  SELECT m, sum(CASE WHEN issued <= m THEN cents ELSE 0 END) AS billed_to_date,
         sum(CASE WHEN k <= 0 THEN 0 ELSE sign(cents) * ((2 * abs(cents) * least(k, n) + n) // (2 * n)) END) AS earned_to_date
  FROM (SELECT *, date_diff('month', issued, m) + 1 AS k FROM months, inv) GROUP BY m
),
steps AS (
  SELECT *, coalesce(lag(billed_to_date) OVER (ORDER BY m), 0) AS b0, coalesce(lag(earned_to_date) OVER (ORDER BY m), 0) AS e0
  FROM standing
)
SELECT m AS month_start, ((b0 - e0)::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS opening_deferred_usd,
       ((billed_to_date - b0)::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS billed_usd,
       ((earned_to_date - e0)::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS earned_usd,
       ((billed_to_date - earned_to_date)::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS closing_deferred_usd
FROM steps
