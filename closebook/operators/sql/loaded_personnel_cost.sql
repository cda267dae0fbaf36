SELECT employee_id, month_start, department_id, monthly_base_salary_usd, bonus_accrual_usd,
  round(monthly_base_salary_usd * 0.15, 2)::DECIMAL(18,2) AS derived_benefits_usd,
  round(monthly_base_salary_usd * 0.0765, 2)::DECIMAL(18,2) AS derived_payroll_taxes_usd,
  (monthly_base_salary_usd + bonus_accrual_usd + round(monthly_base_salary_usd * 0.15, 2)
     + round(monthly_base_salary_usd * 0.0765, 2))::DECIMAL(18,2) AS derived_total_usd,
  total_personnel_cost_usd AS stored_total_usd,
  (total_personnel_cost_usd - (monthly_base_salary_usd + bonus_accrual_usd + round(monthly_base_salary_usd * 0.15, 2)
     + round(monthly_base_salary_usd * 0.0765, 2)))::DECIMAL(18,2) AS difference_usd
FROM fact_headcount_monthly
