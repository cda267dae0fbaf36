-- needs: detail
, months AS (SELECT unnest(range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start),
revenue AS (
  SELECT pnl_line, region_id, month_start, sum(amount_usd) AS amount FROM detail
  WHERE scenario = 'Actual' AND statement_section = 'Revenue' AND month_start BETWEEN DATE '2023-01-01' AND DATE '2026-06-01' GROUP BY ALL
), series AS (
  SELECT s.pnl_line, s.region_id, m.month_start, coalesce(amount, 0)::DECIMAL(18,2) AS amount
  FROM (SELECT DISTINCT pnl_line, region_id FROM revenue) s CROSS JOIN months m
  LEFT JOIN revenue r ON r.pnl_line = s.pnl_line AND r.region_id = s.region_id AND r.month_start = m.month_start
), folded AS (
  SELECT pnl_line, region_id, c.month_start AS cutoff_month, list_reduce(
      list(struct_pack(level := s.amount::DOUBLE, trend := 0::DOUBLE) ORDER BY s.month_start),
      lambda old, new: struct_pack(
        level := 0.5::DOUBLE * new.level + 0.5::DOUBLE * (old.level + old.trend),
        trend := 0.1::DOUBLE * ((0.5::DOUBLE * new.level + 0.5::DOUBLE * (old.level + old.trend)) - old.level) + 0.9::DOUBLE * old.trend)) AS state
  FROM series s JOIN months c ON s.month_start <= c.month_start AND c.month_start >= DATE '2024-12-01' GROUP BY ALL
), ahead AS (
  SELECT *, unnest(range(1, 7)) AS h FROM folded
), forecasts AS (
  SELECT pnl_line, region_id, cutoff_month, (cutoff_month + to_months(h::INT))::DATE AS month_start,
    state.level + h * state.trend AS forecast_usd FROM ahead
)
SELECT f.pnl_line, f.region_id, f.cutoff_month, f.month_start, forecast_usd, amount AS actual_usd,
  forecast_usd - amount::DOUBLE AS error_usd, (forecast_usd - amount::DOUBLE) / nullif(amount::DOUBLE, 0) AS error_pct
FROM forecasts f LEFT JOIN series s ON s.pnl_line = f.pnl_line AND s.region_id = f.region_id AND s.month_start = f.month_start
