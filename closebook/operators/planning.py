"""Plan building: a growth budget from prior-year actuals, and a reforecast.

Both produce one row per plan-year month and revenue line. The month-line
grid is a handful of rows built from the configuration; the amounts come
from the scenario detail, summed to month and line before the join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import date_lit, money, zero_if_null


def _plan_grid(spark, cfg: ReviewConfig, rates) -> DataFrame:
    """Every plan-year month crossed with the given (P&L line, rate) pairs."""
    months = F.sequence(date_lit(cfg.plan_year_start), date_lit(cfg.plan_year_end),
                        F.expr("interval 1 month"))
    lines = F.array(*[F.struct(F.lit(line).alias("pnl_line"),
                               F.lit(Decimal(rate)).cast("decimal(9,4)").alias("rate"))
                      for line, rate in rates])
    return (spark.range(1)
            .select(F.explode(months).alias("month_start"))
            .select("month_start", F.explode(lines).alias("l"))
            .select("month_start", "l.pnl_line", "l.rate"))


def _line_sums(detail: DataFrame, scenario: str, lines) -> DataFrame:
    return (detail.where((F.col("scenario") == scenario) & F.col("pnl_line").isin(*lines))
            .groupBy("month_start", "pnl_line").agg(F.sum("amount_usd").alias("amount")))


def growth_budget(detail: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year revenue budget: the same month of prior-year actuals grown by a rate per line."""
    lines = [line for line, _ in cfg.budget_growth]
    prior = (_line_sums(detail, cfg.actual_label, lines)
             .where(F.year("month_start") == cfg.prior_year)
             .withColumn("month_start", F.add_months("month_start", 12)))
    grid = _plan_grid(detail.sparkSession, cfg, cfg.budget_growth)
    joined = grid.join(prior, ["month_start", "pnl_line"], "left")
    base = zero_if_null("amount")
    return joined.select(
        "month_start", "pnl_line",
        money(base).alias("prior_year_usd"),
        F.col("rate").cast("double").alias("growth_rate"),
        money(base * (F.lit(Decimal("1")) + F.col("rate"))).alias("budget_usd"))


def reforecast(detail: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed months at actuals, open months at budget adjusted by a rate per line."""
    lines = [line for line, _ in cfg.reforecast_adjustment]
    closed = F.col("month_start") <= date_lit(cfg.closing_month)
    actual = _line_sums(detail, cfg.actual_label, lines).withColumnRenamed("amount", "actual")
    budget = _line_sums(detail, cfg.budget_label, lines).withColumnRenamed("amount", "budget")
    grid = _plan_grid(detail.sparkSession, cfg, cfg.reforecast_adjustment)
    joined = (grid.join(actual, ["month_start", "pnl_line"], "left")
              .join(budget, ["month_start", "pnl_line"], "left"))
    adjustment = F.when(closed, F.lit(Decimal("0"))).otherwise(F.col("rate"))
    base = F.when(closed, zero_if_null("actual")).otherwise(zero_if_null("budget"))
    return joined.select(
        "month_start", "pnl_line",
        F.when(closed, F.lit(cfg.actual_label)).otherwise(F.lit(cfg.budget_label)).alias("base_source"),
        money(base).alias("base_usd"),
        adjustment.cast("double").alias("adjustment"),
        money(base * (F.lit(Decimal("1")) + adjustment)).alias("forecast_usd"))
