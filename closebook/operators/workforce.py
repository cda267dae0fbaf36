"""Workforce: payroll against the employee register and the staffing plan, hires and leavers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig, add_months
from closebook.functions.money import date_lit, money, ratio, zero_if_null, zero_money


def _months(start: Column, end: Column) -> Column:
    """First days of the months from ``start`` to ``end``; none if it ends before it starts."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))


def payroll_roster_check(employee: DataFrame, headcount: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Employee-months in which payroll and the employee register disagree.

    Both sides are reduced to employee-months in one exchange; only months
    that disagree are looked up in the register again.
    """
    first, last = date_lit(cfg.payroll_start), date_lit(cfg.closing_month)
    hired, left = F.trunc("hire_month", "month"), F.trunc("end_month", "month")
    employed = (employee.where(left.isNull() | (left >= hired))
                .select("employee_id", F.explode(_months(
                    F.greatest(hired, first), F.least(left, last))).alias("month_start"),
                    F.lit(True).alias("employed"), F.lit(False).alias("paid"), zero_money().alias("cost")))
    paid = headcount.select("employee_id", F.trunc("month_start", "month").alias("month_start"), F.lit(False).alias("employed"),
                            F.lit(True).alias("paid"), F.col("total_personnel_cost_usd").alias("cost")).where(
        F.col("month_start").between(first, last))
    differing = (employed.unionByName(paid).groupBy("employee_id", "month_start")
                 .agg(F.bool_or("employed").alias("employed"), F.bool_or("paid").alias("paid"), F.sum("cost").alias("cost"))
                 .where(F.col("employed") != F.col("paid")))
    register = employee.select("employee_id", "department_id", F.lit(True).alias("registered"))
    issue = (F.when(F.col("employed"), "Missing from payroll").when(F.col("registered"), "Paid outside employment")
             .otherwise("Not in register"))
    return differing.join(register, "employee_id", "left").select(
        "employee_id", "month_start", issue.alias("issue"), "department_id",
        money(zero_if_null("cost")).alias("personnel_cost_usd"))


def staffing_plan_variance(headcount: DataFrame, plan: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payroll against the staffing plan, split into open positions and pay per position.

    Open positions are valued at the planned cost of a position; without
    planned positions they explain the whole variance.
    """
    keys = ["month_start", "department_id", "region_id"]
    columns = {"planned_fte": (plan, "planned_fte"), "planned_cost": (plan, "planned_cost_usd"),
               "actual_fte": (headcount, "fte"), "actual_cost": (headcount, "total_personnel_cost_usd")}

    def side(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("month_start").between(*map(date_lit, cfg.ytd_window))).select(*keys, *[
            (F.col(column) if source is rows else F.lit(None)).cast("decimal(18,2)").alias(name)
            for name, (source, column) in columns.items()])

    sums = side(plan).unionByName(side(headcount)).groupBy(*keys).agg(
        *[money(zero_if_null(F.sum(name))).alias(name) for name in columns])
    variance = F.col("planned_cost") - F.col("actual_cost")
    # Multiplied before dividing, so that only the result is rounded.
    open_positions = (F.col("planned_fte") - F.col("actual_fte")).cast("decimal(14,2)")
    staffing = F.when(F.col("planned_fte") == 0, variance).otherwise(F.try_divide(
        open_positions * F.col("planned_cost").cast("decimal(16,2)"), F.col("planned_fte").cast("decimal(9,2)")))
    return sums.withColumn("staffing", money(staffing)).select(
        *keys, "planned_fte", "actual_fte", F.col("planned_cost").alias("planned_cost_usd"),
        F.col("actual_cost").alias("actual_cost_usd"), money(variance).alias("cost_variance_usd"),
        F.col("staffing").alias("staffing_effect_usd"), money(variance - F.col("staffing")).alias("pay_effect_usd"))


def workforce_movements(employee: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hires, leavers, closing staff and twelve-month attrition per month and department.

    Employees are counted into hires and leavers per department and month
    first; the running totals are over these few counts. Whatever happened
    more than a year before the first reported month is one opening count.
    """
    start, end = cfg.payroll_start, cfg.closing_month
    base = add_months(start, -13)
    hired, left = F.trunc("hire_month", "month"), F.trunc("end_month", "month")
    events = (employee.where(hired.isNotNull() & (left.isNull() | (left >= hired)))
              .select("department_id", F.inline(F.array(
                  F.struct(hired.alias("month"), F.lit(1).alias("hire"), F.lit(0).alias("leave")),
                  F.struct(left.alias("month"), F.lit(0).alias("hire"), F.lit(1).alias("leave")))))
              .where("month is not null")
              .groupBy("department_id", F.greatest("month", date_lit(base)).alias("month"))
              .agg(F.sum("hire").alias("hires"), F.sum("leave").alias("leavers")))
    counts = events.groupBy("department_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "month", F.struct("hires", "leavers")))).alias("counts"))
    months = counts.select("department_id", "counts", F.explode(_months(date_lit(base), date_lit(end))).alias("month_start"))
    filled = months.select("department_id", "month_start", *[
        F.coalesce(F.try_element_at("counts", F.col("month_start"))[name], F.lit(0)).cast("bigint").alias(name)
        for name in ("hires", "leavers")])
    order = Window.partitionBy("department_id").orderBy("month_start")
    year = order.rowsBetween(-11, 0)
    return (filled.withColumn("closing_employees", F.sum(F.col("hires") - F.col("leavers")).over(order))
            .withColumn("opening_employees", F.col("closing_employees") - F.col("hires") + F.col("leavers"))
            .withColumn("attrition_rate", ratio(F.sum("leavers").over(year) * 12, F.sum("opening_employees").over(year)))
            .where(F.col("month_start") >= date_lit(start))
            .select("month_start", "department_id", "opening_employees", "hires", "leavers", "closing_employees",
                    "attrition_rate"))
