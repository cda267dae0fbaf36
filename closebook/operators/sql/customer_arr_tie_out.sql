-- needs: bridge
, crm AS (SELECT sum(current_arr_usd) AS a, count(*) FILTER (WHERE current_arr_usd > 0) AS n FROM dim_customer),
br AS (SELECT max(ending_arr_usd) AS e, max(active_customers) AS n FROM arr_bridge_monthly WHERE month_start = DATE '2026-06-01')
SELECT round(crm.a, 2)::DECIMAL(18,2) AS crm_arr_usd, crm.n::BIGINT AS crm_customers,
  br.e::DECIMAL(18,2) AS bridge_ending_arr_usd, br.n::BIGINT AS bridge_active_customers,
  round(crm.a - br.e, 2)::DECIMAL(18,2) AS difference_usd
FROM crm, br
