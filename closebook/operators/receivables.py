"""Receivables and billing: aging, exposure, past-due customers, DSO, expected receipts, deferred revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig, add_months
from closebook.functions.money import date_lit, money, ratio, sum_where, zero_if_null
from closebook.functions.ranking import top_k

# Aging buckets in age order, with the largest days past due each one holds.
AGING_BUCKETS = [("Current", 0), ("1-30 days", 30), ("31-60 days", 60), ("61-90 days", 90)]
OLDEST_BUCKET = "90+ days"


def aging_bucket(days: str = "days_past_due"):
    """Bucket of a days-past-due value; a missing due date is the oldest bucket."""
    expr = None
    for name, upper in AGING_BUCKETS:
        test = F.col(days) <= upper
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr.otherwise(OLDEST_BUCKET)


def bucket_order(bucket: str = "aging_bucket"):
    expr = None
    for position, (name, _) in enumerate(AGING_BUCKETS, start=1):
        test = F.col(bucket) == name
        expr = F.when(test, position) if expr is None else expr.when(test, position)
    return expr.otherwise(len(AGING_BUCKETS) + 1)


AGING_COLUMNS = [
    "invoice_id", "customer_id", "customer_name", "segment", "region_name", "project_id",
    "invoice_type", "issue_date", "due_date", "invoice_amount_usd", "amount_paid_usd",
    "outstanding_usd", "invoice_status", "days_past_due", "aging_bucket", "as_of_date",
]


def ar_aging(tables, customer_columns: tuple[str, ...] = ()) -> DataFrame:
    """Open invoices with customer attributes, days past due and aging bucket.

    Invoices of unknown customers, or customers in an unknown region, are
    left out; repeated invoice rows stay as stored. ``customer_columns``
    appends further customer attributes after the standard columns.
    """
    invoices = tables["fact_invoice"].where(F.col("outstanding_usd") > 0)
    customer = tables["dim_customer"].select(
        "customer_id", "customer_name", "segment", "region_id", *customer_columns)
    region = tables["dim_region"].select("region_id", "region_name")
    joined = invoices.join(customer, "customer_id").join(region, "region_id")
    aged = (joined.withColumn("days_past_due", F.datediff("as_of_date", "due_date").cast("bigint"))
            .withColumn("aging_bucket", aging_bucket()))
    return aged.select(*AGING_COLUMNS, *customer_columns)


def ar_aging_summary(aging: DataFrame) -> DataFrame:
    """Open receivables per bucket in age order, with each bucket's share."""
    sums = aging.groupBy("aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("outstanding_usd").alias("open"))
    # At most five buckets: the whole-result window is over five rows.
    total = F.sum("open").over(Window.partitionBy())
    return (sums.select("aging_bucket", F.col("invoice_count").cast("bigint"),
                        money("open").alias("outstanding_usd"),
                        ratio("open", total).alias("share_of_open_ar"))
            .orderBy(bucket_order()))


def ar_exposure(aging: DataFrame, by: str = "region_name") -> DataFrame:
    """Open and past-due receivables per value of ``by`` (a missing due date is past due)."""
    past_due = F.col("aging_bucket") != "Current"
    sums = aging.groupBy(by).agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.sum("outstanding_usd").alias("open"),
        sum_where(past_due, "outstanding_usd").alias("past_due"))
    return sums.select(
        by, F.col("open_invoices").cast("bigint"),
        money("open").alias("open_ar_usd"),
        money("past_due").alias("past_due_usd"),
        ratio("past_due", "open").alias("past_due_share"))


def ar_exposure_by_region(aging: DataFrame) -> DataFrame:
    """Open and past-due receivables per customer region."""
    return ar_exposure(aging, "region_name")


def payment_behavior(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """How paid invoices were paid, per customer segment and invoice type.

    Copies of an invoice (rows equal in invoice_id) count once. Over paid
    invoices of known customers: the number paid, the average and longest
    days to pay, and the share paid after the due date.
    """
    paid = (invoice.where(F.col("paid_date").isNotNull() & F.col("days_to_pay").isNotNull())
            .dropDuplicates(["invoice_id"])
            .join(customer.select("customer_id", "segment"), "customer_id"))
    late = F.col("paid_date") > F.col("due_date")
    sums = paid.groupBy("segment", "invoice_type").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.sum("days_to_pay").alias("days"),
        F.max("days_to_pay").alias("longest"),
        F.count_if(late).alias("late"))
    return sums.select(
        "segment", "invoice_type", F.col("paid_invoices").cast("bigint"),
        F.round(F.col("days").cast("decimal(18,2)") / F.col("paid_invoices"), 2).cast("double")
        .alias("avg_days_to_pay"),
        F.col("longest").cast("int").alias("max_days_to_pay"),
        F.round(F.col("late") / F.col("paid_invoices"), 4).alias("paid_late_share"))


def past_due_customers(aging: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers with the largest past-due balances."""
    sums = (aging.where(F.col("aging_bucket") != "Current")
            .groupBy("customer_id", "customer_name", "segment", "region_name")
            .agg(F.sum("outstanding_usd").alias("past_due"),
                 F.count(F.lit(1)).alias("past_due_invoices"),
                 F.max("days_past_due").alias("oldest_days_past_due")))
    order = [F.col("past_due").desc(), F.col("customer_id").asc()]
    return (top_k(sums, order, cfg.past_due_customers, "past_due_rank")
            .orderBy("past_due_rank")
            .select("past_due_rank", "customer_id", "customer_name", "segment", "region_name",
                    money("past_due").alias("past_due_usd"),
                    F.col("past_due_invoices").cast("bigint"),
                    F.col("oldest_days_past_due").cast("bigint")))


def days_sales_outstanding(aging: DataFrame, pnl: DataFrame,
                           cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open receivables over trailing revenue, times the days of the revenue window."""
    start, end = cfg.dso_window
    days_in_window = (add_months(end, 1) - start).days
    open_ar = aging.agg(F.sum("outstanding_usd").alias("open"))
    revenue = (pnl.where((F.col("scenario") == cfg.actual_label)
                         & F.col("month_start").between(date_lit(start), date_lit(end)))
               .agg(sum_where(F.lit(True), "total_revenue_usd").alias("revenue")))
    dso = F.try_divide(F.col("open").cast("decimal(18,2)") * days_in_window,
                       F.col("revenue").cast("decimal(18,2)"))
    return open_ar.crossJoin(revenue).select(
        money("open").alias("open_ar_usd"),
        money("revenue").alias("trailing_revenue_usd"),
        F.lit(days_in_window).cast("int").alias("days_in_window"),
        F.round(dso, 2).cast("double").alias("dso_days"))


def collections_forecast(invoice: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly cash receipts expected from open invoices, by how long each customer usually takes.

    A customer without payment history takes as long as all customers on
    average. What should have been paid by the as-of date is expected the day
    after it. Copies of an invoice count once, and open amounts are summed per
    customer and issue date before they meet the payment history.
    """
    invoices = invoice.select("invoice_id", "customer_id", "issue_date", "days_to_pay", "invoice_amount_usd",
                              "outstanding_usd").dropDuplicates(["invoice_id"])
    history = (invoices.where((F.col("invoice_amount_usd") > 0) & F.col("days_to_pay").isNotNull())
               .groupBy("customer_id").agg(F.sum("days_to_pay").alias("days"), F.count(F.lit(1)).alias("paid")))

    def usual(days: str, paid: str):
        return F.round(F.try_divide(F.col(days).cast("decimal(18,0)"), F.col(paid).cast("decimal(18,0)"))).cast("int")

    everyone = history.agg(F.sum("days").alias("all_days"), F.sum("paid").alias("all_paid")).select(
        F.coalesce(usual("all_days", "all_paid"), F.lit(0)).alias("average"))
    opened = (invoices.where(F.col("outstanding_usd") > 0).groupBy("customer_id", "issue_date")
              .agg(F.count(F.lit(1)).alias("invoices"), F.sum("outstanding_usd").alias("open")))
    next_day = date_lit(cfg.as_of_date + dt.timedelta(days=1))
    expected = (opened.join(history.select("customer_id", usual("days", "paid").alias("own")), "customer_id", "left")
                .crossJoin(everyone)
                .withColumn("usual_date", F.date_add("issue_date", F.coalesce("own", "average"))))
    return (expected.groupBy(F.trunc(F.greatest("usual_date", next_day), "month").alias("month_start")).agg(
        F.sum("invoices").alias("invoice_count"), money(F.sum("open")).alias("expected_usd"),
        money(sum_where(F.col("usual_date") < next_day, "open")).alias("past_usual_date_usd")))


# Months that one subscription invoice covers, per billing cadence (one month for any other).
BILLED_MONTHS = {"Annual": 12, "Quarterly": 3}


def deferred_revenue_schedule(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Roll-forward of subscription revenue billed in advance, until the last billed month is earned.

    Every invoice is earned in equal monthly parts from its issue month on;
    rounding the running total leaves no remainder. Only sums per month, of
    which there are few, are rolled forward.
    """
    invoices = (invoice.where(F.col("invoice_type") == "Subscription")
                .select("invoice_id", "customer_id", "issue_date", "invoice_amount_usd").dropDuplicates(["invoice_id"]))
    cadence = F.col("billing_cadence")
    covered = F.lit(1)
    for name, months in BILLED_MONTHS.items():
        covered = F.when(cadence == name, months).otherwise(covered)
    parts = (invoices.join(customer.select("customer_id", "billing_cadence"), "customer_id")
             .select(F.trunc("issue_date", "month").alias("issued"), F.col("invoice_amount_usd").alias("amount"),
                     covered.alias("n"))
             # Equal amounts issued in one month are earned alike, so they are counted, not repeated.
             .groupBy("issued", "amount", "n").agg(F.count(F.lit(1)).alias("times"))
             .withColumn("k", F.explode(F.sequence(F.lit(1), "n"))))

    def earned_after(months):
        return money(F.col("amount") * months / F.col("n"))

    flows = parts.groupBy(F.add_months("issued", F.col("k") - 1).alias("month_start")).agg(
        F.sum(F.when(F.col("k") == 1, F.col("amount") * F.col("times")).otherwise(0)).alias("billed"),
        F.sum((earned_after(F.col("k")) - earned_after(F.col("k") - 1)) * F.col("times")).alias("earned"))
    first_to_last = F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month"))
    months = flows.agg(first_to_last.alias("months")).select(F.explode("months").alias("month_start"))
    so_far = Window.orderBy("month_start")
    return (months.join(flows, "month_start", "left")
            .withColumn("billed", zero_if_null("billed")).withColumn("earned", zero_if_null("earned"))
            .withColumn("closing", F.sum(F.col("billed") - F.col("earned")).over(so_far))
            .select("month_start", money(F.col("closing") - F.col("billed") + F.col("earned")).alias("opening_deferred_usd"),
                    money("billed").alias("billed_usd"), money("earned").alias("earned_usd"),
                    money("closing").alias("closing_deferred_usd")))
