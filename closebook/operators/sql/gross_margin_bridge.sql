-- needs: detail
, m AS (
  SELECT month_start, coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Subscription Revenue'), 0)::DOUBLE AS s,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Professional Services Revenue'), 0)::DOUBLE AS v,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Cost of Subscription'), 0)::DOUBLE AS c,
    coalesce(sum(amount_usd) FILTER (WHERE pnl_line = 'Cost of Services'), 0)::DOUBLE AS d,
    coalesce(sum(amount_usd) FILTER (WHERE account_id = 'A5000'), 0)::DOUBLE AS h,
    coalesce(sum(amount_usd) FILTER (WHERE account_id = 'A5020'), 0)::DOUBLE AS l
  FROM detail WHERE scenario = 'Actual' GROUP BY ALL
), u AS (SELECT month_start, sum(billable_hours)::DOUBLE / nullif(sum(available_hours)::DOUBLE, 0) AS u FROM fact_utilization_monthly GROUP BY ALL),
x AS (SELECT m.*, u, 1 - c / nullif(s, 0) AS a, 1 - d / nullif(v, 0) AS b, v / nullif(s + v, 0) AS w,
        1 - (c + d) / nullif(s + v, 0) AS margin FROM m LEFT JOIN u USING (month_start)),
e AS (
  SELECT n.month_start, n.margin AS m1, o.margin AS m0, (n.w - o.w) * (o.b - o.a) AS mix,
    (1 - n.w) * (o.h / nullif(o.s, 0) - n.h / nullif(n.s, 0)) AS hosting, (1 - n.w) * (n.a - o.a) AS subscription,
    n.w * (o.l / nullif(o.v, 0)) * (1 - o.u / nullif(n.u, 0)) AS utilization, n.w * (n.b - o.b) AS services
  FROM x n JOIN x o ON o.month_start + INTERVAL 12 MONTH = n.month_start
)
SELECT month_start, round(m1, 6) AS gross_margin_pct, round(m0, 6) AS prior_margin_pct, round(m1 - m0, 6) AS change_pct,
  round(mix, 6) AS mix_effect, round(hosting, 6) AS hosting_effect, round(subscription - hosting, 6) AS other_subscription_effect,
  round(utilization, 6) AS utilization_effect, round(services - utilization, 6) AS other_services_effect
FROM e
