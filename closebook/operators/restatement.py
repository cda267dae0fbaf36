"""The income statement as each month-end report knew it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import date_lit, money, sum_where
from closebook.operators.ledger import ledger_lines
from closebook.operators.pnl import COST_OF_REVENUE, OPERATING_EXPENSE, REVENUE

# Last day of the next month on which lines still reach a month's report.
CLOSING_DAY = 12


def pnl_as_reported(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, gross profit and EBITDA of every closed month in every report from then on.

    A line is known from the first report that closes after its load. Lines
    are summed to their month and that report, a few thousand rows at any
    size; running totals over the reports then give what each one knew.
    """
    lines = ledger_lines(tables["fact_gl_actuals"].select(
        "gl_line_id", "loaded_at", "journal_id", "month_start", "account_id", "department_id", "region_id",
        "business_line", "customer_id", "project_id", "amount_usd"))
    section, amount = F.col("statement_section"), F.col("amount_usd")
    loaded = F.trunc(F.col("loaded_at").cast("date"), "month")
    first_report = F.when(F.dayofmonth("loaded_at") <= CLOSING_DAY, F.add_months(loaded, -1)).otherwise(loaded)
    start, end = date_lit(cfg.history_start), date_lit(cfg.closing_month)
    learned = (lines.join(tables["dim_account"].select("account_id", "statement_section"), "account_id")
               .join(tables["dim_department"].select("department_id"), "department_id")
               .join(tables["dim_region"].select("region_id"), "region_id")
               .where(F.col("month_start") <= end)
               .groupBy("month_start", F.greatest(first_report, "month_start", start).alias("report_month"))
               .agg(sum_where(section == REVENUE, amount).alias("revenue"),
                    sum_where(section == COST_OF_REVENUE, amount).alias("cost"),
                    sum_where(section == OPERATING_EXPENSE, amount).alias("expense")))
    reports = learned.select("month_start").distinct().select("month_start", F.explode(F.sequence(
        F.greatest(F.col("month_start"), start), end, F.expr("interval 1 month"))).alias("report_month"))
    month = Window.partitionBy("month_start").orderBy("report_month")
    known = reports.join(learned, ["month_start", "report_month"], "left").select(
        "report_month", "month_start",
        *[F.coalesce(F.sum(c).over(month), F.lit(0)).alias(c) for c in ("revenue", "cost", "expense")])
    reported = known.select(
        "report_month", "month_start", money("revenue").alias("total_revenue_usd"),
        money(F.col("revenue") - F.col("cost")).alias("gross_profit_usd"),
        money(F.col("revenue") - F.col("cost") - F.col("expense")).alias("adjusted_ebitda_usd"))

    def restated(column: str):
        return money(F.col(column) - F.lag(column).over(month))

    return reported.select("*", restated("total_revenue_usd").alias("revenue_restated_usd"),
                           restated("adjusted_ebitda_usd").alias("ebitda_restated_usd"))
