"""Revenue forecasts by smoothing, measured on past cut-offs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import MONEY, date_lit
from closebook.operators.pnl import REVENUE, scenario_pnl_detail

# Weight of the newest month in the level, and of the newest change in the trend.
LEVEL_WEIGHT, TREND_WEIGHT = 0.5, 0.1
HORIZON = 6
# Months of history before the first cut-off.
FIRST_HISTORY = 24


def smoothed(amounts: Column) -> Column:
    """Level and trend after each month of an array of amounts."""
    def state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def step(states: Column, amount: Column) -> Column:
        old = F.element_at(states, -1)
        level = LEVEL_WEIGHT * amount + (1 - LEVEL_WEIGHT) * (old["level"] + old["trend"])
        trend = TREND_WEIGHT * (level - old["level"]) + (1 - TREND_WEIGHT) * old["trend"]
        return F.concat(states, F.array(state(level, trend)))

    values = F.transform(amounts, lambda a: a.cast("double"))
    return F.aggregate(F.slice(values, 2, F.size(values)), F.array(state(values[0], F.lit(0.0))), step)


def revenue_forecast_backtest(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecasts per revenue line and region from every cut-off, with their errors where the month is closed.

    The ledger is summed to months first; a series is then one short array,
    folded from its first month on, so no forecast sees a month after its cut-off.
    """
    start, end = date_lit(cfg.history_start), date_lit(cfg.closing_month)
    detail = scenario_pnl_detail(tables, cfg, (cfg.actual_label,), (cfg.history_start, cfg.closing_month))
    monthly = (detail.where(F.col("statement_section") == REVENUE)
               .groupBy("pnl_line", "region_id", "month_start").agg(F.sum("amount_usd").cast(MONEY).alias("amount")))
    by_month = F.map_from_entries(F.collect_list(F.struct("month_start", "amount")))
    series = monthly.groupBy("pnl_line", "region_id").agg(by_month.alias("by_month")).select(
        "pnl_line", "region_id", F.transform(F.sequence(start, end, F.expr("interval 1 month")), lambda month: F.coalesce(
            F.try_element_at("by_month", month), F.lit(0).cast(MONEY))).alias("amounts"))
    cutoffs = series.select("pnl_line", "region_id", "amounts", F.posexplode(smoothed(F.col("amounts"))).alias("at", "state"))
    ahead = cutoffs.where(F.col("at") >= FIRST_HISTORY - 1).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    actual = F.get("amounts", F.col("at") + F.col("ahead"))
    forecasts = ahead.select(
        "pnl_line", "region_id", F.add_months(start, F.col("at")).alias("cutoff_month"),
        F.add_months(start, F.col("at") + F.col("ahead")).alias("month_start"),
        (F.col("state.level") + F.col("ahead") * F.col("state.trend")).alias("forecast_usd"), actual.alias("actual_usd"))
    error = F.col("forecast_usd") - F.col("actual_usd").cast("double")
    return forecasts.select("*", error.alias("error_usd"),
                            F.try_divide(error, F.col("actual_usd").cast("double")).alias("error_pct"))
