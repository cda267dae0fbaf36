WITH pay AS (SELECT month_start, sum(total_personnel_cost_usd) AS cost FROM fact_headcount_monthly WHERE department_id = 'D03' GROUP BY 1),
hrs AS (SELECT month_start, sum(available_hours) AS avail FROM fact_utilization_monthly GROUP BY 1),
rate AS (SELECT month_start, cost, avail FROM pay JOIN hrs USING (month_start)),
p AS (SELECT project_id, month_start, sum(billable_hours) AS billable, sum(direct_labor_cost_usd) AS stored
      FROM fact_project_financials GROUP BY ALL)
SELECT p.project_id, p.month_start, p.billable::DECIMAL(18,2) AS billable_hours,
  round(cost / nullif(avail, 0), 4)::DOUBLE AS cost_per_available_hour,
  round(billable * cost / nullif(avail, 0), 2)::DECIMAL(18,2) AS allocated_labor_usd,
  round(stored, 2)::DECIMAL(18,2) AS stored_labor_usd
FROM p LEFT JOIN rate USING (month_start)
