-- needs: bridge
SELECT b.month_start, b.opening_arr_usd, p.ending_arr_usd AS previous_ending_arr_usd,
  (b.opening_arr_usd - p.ending_arr_usd)::DECIMAL(18,2) AS continuity_gap_usd,
  (b.ending_arr_usd - (b.opening_arr_usd + b.new_arr_usd + b.expansion_arr_usd - b.contraction_arr_usd - b.churn_arr_usd))::DECIMAL(18,2) AS footing_gap_usd
FROM arr_bridge_monthly b LEFT JOIN arr_bridge_monthly p ON p.month_start = b.month_start - INTERVAL 1 MONTH
