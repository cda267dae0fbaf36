WITH staff AS (
  SELECT department_id, date_trunc('month', hire_month)::DATE AS h, date_trunc('month', end_month)::DATE AS e
  FROM dim_employee WHERE end_month IS NULL OR date_trunc('month', end_month) >= date_trunc('month', hire_month)
),
months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m),
counts AS (
  SELECT m, department_id, count(*) FILTER (h < m AND (e IS NULL OR e >= m)) AS opening,
         count(*) FILTER (h = m) AS hires, count(*) FILTER (e = m) AS leavers,
         count(*) FILTER (h <= m AND (e IS NULL OR e > m)) AS closing
  FROM months, staff GROUP BY ALL
)
SELECT m AS month_start, department_id, opening AS opening_employees, hires, leavers, closing AS closing_employees,
       (SELECT round(sum(leavers) / nullif(avg(opening), 0), 4) FROM counts y
        WHERE y.department_id = c.department_id AND y.m BETWEEN c.m - INTERVAL 11 MONTH AND c.m) AS attrition_rate
FROM counts c WHERE m >= DATE '2023-01-01'
