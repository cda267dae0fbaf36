WITH plan AS (
  SELECT month_start, department_id, region_id, sum(planned_fte) AS pf, sum(planned_cost_usd) AS pc
  FROM fact_headcount_plan GROUP BY ALL
),
pay AS (
  SELECT month_start, department_id, region_id, sum(coalesce(fte, 0)) AS af, sum(total_personnel_cost_usd) AS ac
  FROM fact_headcount_monthly GROUP BY ALL
),
both_sides AS (
  SELECT month_start, department_id, region_id, coalesce(pf, 0) AS pf, coalesce(af, 0) AS af, coalesce(pc, 0) AS pc, coalesce(ac, 0) AS ac
  FROM plan FULL JOIN pay USING (month_start, department_id, region_id)
  WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
),
effects AS (
  -- In hundredths of a cent over hundredths of a position, rounded half away from zero to cents.
  SELECT *, CASE WHEN pf = 0 THEN ((pc - ac) * 100)::HUGEINT ELSE
    sign(pf - af) * ((2 * abs(((pf - af) * 100)::HUGEINT) * (pc * 100)::HUGEINT + (pf * 100)::HUGEINT) // (2 * (pf * 100)::HUGEINT)) END AS cents
  FROM both_sides
)
SELECT month_start, department_id, region_id, pf::DECIMAL(18,2) AS planned_fte, af::DECIMAL(18,2) AS actual_fte,
       pc::DECIMAL(18,2) AS planned_cost_usd, ac::DECIMAL(18,2) AS actual_cost_usd, (pc - ac)::DECIMAL(18,2) AS cost_variance_usd,
       (cents::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS staffing_effect_usd,
       (pc - ac - cents::DECIMAL(18,2) * 0.01)::DECIMAL(18,2) AS pay_effect_usd
FROM effects
