WITH months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m),
people AS (SELECT employee_id FROM dim_employee UNION SELECT employee_id FROM fact_headcount_monthly),
pay AS (
  SELECT employee_id, date_trunc('month', month_start)::DATE AS m, sum(total_personnel_cost_usd) AS cost
  FROM fact_headcount_monthly GROUP BY ALL
),
state AS (
  SELECT p.employee_id, months.m, e.department_id, e.employee_id IS NOT NULL AS registered, pay.employee_id IS NOT NULL AS paid, cost,
         coalesce(date_trunc('month', e.hire_month) <= months.m
                  AND date_trunc('month', coalesce(e.end_month, DATE '9999-01-01')) >= months.m, false) AS employed
  FROM people p CROSS JOIN months LEFT JOIN dim_employee e ON e.employee_id = p.employee_id
  LEFT JOIN pay ON pay.employee_id = p.employee_id AND pay.m = months.m
)
SELECT employee_id, m AS month_start,
       CASE WHEN NOT registered THEN 'Not in register' WHEN paid THEN 'Paid outside employment'
            ELSE 'Missing from payroll' END AS issue,
       department_id, coalesce(cost, 0)::DECIMAL(18,2) AS personnel_cost_usd
FROM state WHERE paid <> employed
