WITH RECURSIVE d AS (
  SELECT segment, coalesce(churn_month <= DATE '2026-06-01', false) AS lost,
    datediff('month', contract_start_month, CASE WHEN churn_month <= DATE '2026-06-01' THEN churn_month ELSE DATE '2026-06-01' END) AS age
  FROM dim_customer
), valid AS (SELECT * FROM d WHERE age >= 0),
ages AS (SELECT segment, unnest(range(0, max(age) + 1)) AS age_months FROM valid GROUP BY segment),
counts AS (
  SELECT a.segment, age_months, count(*) FILTER (WHERE age >= age_months) AS at_risk,
    count(*) FILTER (WHERE age = age_months AND lost) AS churned
  FROM ages a JOIN valid v ON v.segment = a.segment GROUP BY ALL
), s AS (
  SELECT *, 1.0::DOUBLE * (1 - churned / at_risk) AS survival_rate FROM counts WHERE age_months = 0
  UNION ALL
  SELECT c.*, s.survival_rate * (1 - c.churned / c.at_risk) FROM s JOIN counts c
    ON c.segment = s.segment AND c.age_months = s.age_months + 1
)
SELECT segment, age_months::INT AS age_months, at_risk, churned, survival_rate FROM s
