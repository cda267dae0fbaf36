WITH bal AS (
  SELECT customer_id, month_start, greatest(sum(ending_mrr_usd), 0) AS b
  FROM fact_subscription_mrr GROUP BY ALL
), cohort AS (
  SELECT customer_id, min(month_start) AS cohort_month FROM bal WHERE b > 0 GROUP BY 1
), sizes AS (
  SELECT c.cohort_month, count(*) AS n, sum(b.b) AS start
  FROM cohort c JOIN bal b ON b.customer_id = c.customer_id AND b.month_start = c.cohort_month
  GROUP BY 1
), last AS (SELECT max(month_start) AS last_month FROM fact_subscription_mrr),
grid AS (
  SELECT s.cohort_month, s.n, s.start, unnest(range(0, datediff('month', s.cohort_month, l.last_month) + 1)) AS age
  FROM sizes s, last l
), kept AS (
  SELECT c.cohort_month, datediff('month', c.cohort_month, b.month_start) AS age,
    sum(b.b) AS r, count(*) FILTER (WHERE b.b > 0) AS a
  FROM cohort c JOIN bal b ON b.customer_id = c.customer_id AND b.month_start >= c.cohort_month
  GROUP BY ALL
)
SELECT g.cohort_month, g.age::INTEGER AS months_since_start, g.n::BIGINT AS cohort_customers,
  round(g.start * 12, 2)::DECIMAL(18,2) AS starting_arr_usd,
  round(coalesce(k.r, 0) * 12, 2)::DECIMAL(18,2) AS retained_arr_usd,
  coalesce(k.a, 0)::BIGINT AS active_customers,
  round(coalesce(k.r, 0) / nullif(g.start, 0), 4)::DOUBLE AS arr_retention,
  round(coalesce(k.a, 0) / g.n, 4)::DOUBLE AS logo_retention
FROM grid g LEFT JOIN kept k ON k.cohort_month = g.cohort_month AND k.age = g.age
