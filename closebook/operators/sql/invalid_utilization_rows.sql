SELECT * FROM fact_utilization_monthly
WHERE available_hours < 0 OR billable_hours < 0 OR internal_hours < 0 OR bench_hours < 0
   OR utilization_rate < 0 OR utilization_rate > 1
