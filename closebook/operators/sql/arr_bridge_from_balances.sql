WITH bal AS (
  SELECT customer_id, month_start, greatest(sum(ending_mrr_usd), 0) AS b
  FROM fact_subscription_mrr GROUP BY ALL
), span AS (
  SELECT customer_id, min(month_start) AS f,
    least((max(month_start) FILTER (WHERE b > 0) + INTERVAL 1 MONTH)::DATE, DATE '2026-06-01') AS l
  FROM bal GROUP BY customer_id HAVING max(month_start) FILTER (WHERE b > 0) IS NOT NULL
), months AS (
  SELECT customer_id, unnest(generate_series(f::TIMESTAMP, l::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start
  FROM span WHERE f <= l
), m AS (
  SELECT m.customer_id, m.month_start, coalesce(cur.b, 0) AS e, coalesce(prev.b, 0) AS o
  FROM months m
  LEFT JOIN bal cur ON cur.customer_id = m.customer_id AND cur.month_start = m.month_start
  LEFT JOIN bal prev ON prev.customer_id = m.customer_id AND prev.month_start = (m.month_start - INTERVAL 1 MONTH)::DATE
), mv AS (
  SELECT *, CASE WHEN o = 0 AND e > 0 THEN e ELSE 0 END AS n,
    CASE WHEN o > 0 AND e > o THEN e - o ELSE 0 END AS x,
    CASE WHEN o > 0 AND e > 0 AND e < o THEN o - e ELSE 0 END AS c,
    CASE WHEN o > 0 AND e = 0 THEN o ELSE 0 END AS ch
  FROM m WHERE o > 0 OR e > 0
)
SELECT month_start, round(sum(o) * 12, 2)::DECIMAL(18,2) AS opening_arr_usd,
  round(sum(n) * 12, 2)::DECIMAL(18,2) AS new_arr_usd, round(sum(x) * 12, 2)::DECIMAL(18,2) AS expansion_arr_usd,
  round(sum(c) * 12, 2)::DECIMAL(18,2) AS contraction_arr_usd, round(sum(ch) * 12, 2)::DECIMAL(18,2) AS churn_arr_usd,
  round(sum(e) * 12, 2)::DECIMAL(18,2) AS ending_arr_usd,
  count(DISTINCT customer_id) FILTER (WHERE e > 0)::BIGINT AS active_customers
FROM mv GROUP BY month_start
