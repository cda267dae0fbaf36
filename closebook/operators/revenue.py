"""Recurring revenue: ARR bridges, MRR movements and customer revenue.

Facts are always summed to their reporting grain before any join, so a
customer with many (or many repeated) rows reaches a join as at most one row
per month and region, and partial aggregation absorbs hot customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import MONEY, date_lit, money, ratio, sum_where, zero_money
from closebook.functions.ranking import global_row_number, top_k

MOVEMENTS = ["opening", "new", "expansion", "contraction", "churn", "ending"]
BRIDGE_COLUMNS = ["month_start"] + [f"{m}_arr_usd" for m in MOVEMENTS] + ["active_customers"]


def _bridge_sums(df: DataFrame, keys: list[str], suffix: str = "mrr_usd",
                 active=None) -> DataFrame:
    """Sum each movement column on its own, times 12, per ``keys``."""
    active = active if active is not None else F.count_if(F.col(f"ending_{suffix}") > 0)
    return df.groupBy(*keys).agg(
        *[money(F.sum(f"{m}_{suffix}") * 12).alias(f"{m}_arr_usd") for m in MOVEMENTS],
        active.cast("bigint").alias("active_customers"))


def arr_bridge_monthly(mrr: DataFrame) -> DataFrame:
    """Monthly ARR bridge: each MRR movement column summed on its own, times 12.

    The columns are never derived from each other, so the bridge shows the
    data as delivered even when it does not foot. ``active_customers``
    counts rows with a positive ending MRR.
    """
    return _bridge_sums(mrr, ["month_start"]).select(BRIDGE_COLUMNS)


def arr_trend(bridge: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    return (bridge.where(F.col("month_start") >= date_lit(cfg.trend_start))
            .orderBy("month_start"))


def arr_bridge_by_segment(mrr: DataFrame, customer: DataFrame) -> DataFrame:
    """Monthly ARR bridge per customer segment; unknown customers are left out."""
    per_customer = mrr.groupBy("month_start", "customer_id").agg(
        *[F.sum(f"{m}_mrr_usd").alias(f"{m}_mrr_usd") for m in MOVEMENTS],
        F.count_if(F.col("ending_mrr_usd") > 0).alias("active"))
    joined = per_customer.join(customer.select("customer_id", "segment"), "customer_id")
    return _bridge_sums(joined, ["month_start", "segment"], active=F.sum("active")).select(
        "month_start", "segment", *BRIDGE_COLUMNS[1:])


def arr_rollforward_continuity(bridge: DataFrame) -> DataFrame:
    """Opening ARR against the previous calendar month's ending, and each month's footing."""
    previous = bridge.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("ending_arr_usd").alias("previous_ending_arr_usd"))
    joined = bridge.join(previous, "month_start", "left")
    footing = F.col("ending_arr_usd") - (
        F.col("opening_arr_usd") + F.col("new_arr_usd") + F.col("expansion_arr_usd")
        - F.col("contraction_arr_usd") - F.col("churn_arr_usd"))
    return joined.select(
        "month_start", "opening_arr_usd", "previous_ending_arr_usd",
        (F.col("opening_arr_usd") - F.col("previous_ending_arr_usd")).cast(MONEY).alias("continuity_gap_usd"),
        footing.cast(MONEY).alias("footing_gap_usd"))


def customer_arr_tie_out(customer: DataFrame, bridge: DataFrame,
                         cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booked ARR in the customer table against the bridge's closing ARR."""
    crm = customer.agg(F.sum("current_arr_usd").alias("crm"),
                       F.count_if(F.col("current_arr_usd") > 0).alias("crm_customers"))
    closing = (bridge.where(F.col("month_start") == date_lit(cfg.closing_month))
               .agg(F.max("ending_arr_usd").alias("bridge"),
                    F.max("active_customers").alias("bridge_active")))
    return crm.crossJoin(closing).select(
        money("crm").alias("crm_arr_usd"),
        F.col("crm_customers").cast("bigint"),
        F.col("bridge").cast(MONEY).alias("bridge_ending_arr_usd"),
        F.col("bridge_active").cast("bigint").alias("bridge_active_customers"),
        money(F.col("crm") - F.col("bridge")).alias("difference_usd"))


def mrr_movements(mrr: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening, new, expansion, contraction and churn MRR derived from balances alone.

    A customer's balance is the month's summed ending MRR, negative taken as
    zero. Its months run from its first row to the month after its last
    positive balance (no later than the closing month), and a month without
    rows has balance zero, so a lapse shows as churn and a return as new.
    """
    balances = (mrr.groupBy("customer_id", "month_start")
                .agg(F.sum("ending_mrr_usd").alias("balance"))
                .withColumn("balance", F.greatest(F.col("balance"), zero_money())))
    spans = (balances.groupBy("customer_id")
             .agg(F.min("month_start").alias("first_month"),
                  F.max(F.when(F.col("balance") > 0, F.col("month_start"))).alias("last_positive"))
             .where(F.col("last_positive").isNotNull())
             .withColumn("last_month", F.least(F.add_months("last_positive", 1),
                                               date_lit(cfg.closing_month)))
             .where(F.col("first_month") <= F.col("last_month")))
    months = spans.select(
        "customer_id",
        F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month_start"))
    filled = (months.join(balances, ["customer_id", "month_start"], "left")
              .withColumn("ending", F.coalesce(F.col("balance"), zero_money())))
    by_customer = Window.partitionBy("customer_id").orderBy("month_start")
    with_opening = filled.withColumn("opening", F.coalesce(F.lag("ending").over(by_customer), zero_money()))
    opening, ending = F.col("opening"), F.col("ending")
    both = (opening > 0) & (ending > 0)
    return (with_opening.where((opening > 0) | (ending > 0)).select(
        "customer_id", "month_start",
        opening.cast(MONEY).alias("opening_mrr_usd"),
        F.when((opening == 0) & (ending > 0), ending).otherwise(zero_money()).cast(MONEY).alias("new_mrr_usd"),
        F.when(both & (ending > opening), ending - opening).otherwise(zero_money()).cast(MONEY).alias("expansion_mrr_usd"),
        F.when(both & (ending < opening), opening - ending).otherwise(zero_money()).cast(MONEY).alias("contraction_mrr_usd"),
        F.when((opening > 0) & (ending == 0), opening).otherwise(zero_money()).cast(MONEY).alias("churn_mrr_usd"),
        ending.cast(MONEY).alias("ending_mrr_usd")))


def arr_bridge_from_balances(movements: DataFrame) -> DataFrame:
    """ARR bridge from derived movements; it foots by construction."""
    return _bridge_sums(movements, ["month_start"]).select(BRIDGE_COLUMNS)


def recognize_subscription_revenue(mrr: DataFrame) -> DataFrame:
    """Stored recognised revenue against the average of opening and ending MRR."""
    derived = money((F.col("opening_mrr_usd") + F.col("ending_mrr_usd")) / 2)
    return mrr.select(
        "customer_id", "month_start",
        F.col("recognized_revenue_usd").alias("stored_revenue_usd"),
        derived.alias("derived_revenue_usd"),
        (F.col("recognized_revenue_usd") - derived).cast(MONEY).alias("difference_usd"))


def customer_revenue_monthly(tables) -> DataFrame:
    """Subscription and services revenue per customer, month and region.

    Keys come from either source; a side with no rows gives 0. Keys whose
    customer or region does not resolve are left out. Both sources are summed
    to the key before the dimension joins.
    """
    keys = ["month_start", "customer_id", "region_id"]
    subscription = tables["fact_subscription_mrr"].select(
        *keys, F.col("recognized_revenue_usd").alias("sub"), zero_money().alias("svc"),
        F.col("ending_mrr_usd").alias("ending"))
    services = tables["fact_project_financials"].select(
        *keys, zero_money().alias("sub"), F.col("revenue_usd").alias("svc"), zero_money().alias("ending"))
    sums = (subscription.unionByName(services)
            .groupBy(*keys)
            .agg(F.sum("sub").alias("sub"), F.sum("svc").alias("svc"), F.sum("ending").alias("ending")))
    customer = tables["dim_customer"].select("customer_id", "customer_name", "segment", "industry")
    region = tables["dim_region"].select("region_id", "region_name")
    return (sums.join(customer, "customer_id").join(region, "region_id").select(
        "month_start", "customer_id", "customer_name", "segment", "industry", "region_name",
        money("sub").alias("subscription_revenue_usd"),
        money("svc").alias("services_revenue_usd"),
        money(F.col("sub") + F.col("svc")).alias("total_revenue_usd"),
        money(F.col("ending") * 12).alias("ending_arr_usd")))


def _in_window(df: DataFrame, window) -> DataFrame:
    start, end = window
    return df.where(F.col("month_start").between(date_lit(start), date_lit(end)))


def customer_ttm(customer_revenue: DataFrame, tables,
                 cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing-twelve-month revenue of every customer, ranked, with its share."""
    sums = (_in_window(customer_revenue, cfg.ttm_window)
            .groupBy("customer_id")
            .agg(F.sum("subscription_revenue_usd").alias("sub"),
                 F.sum("services_revenue_usd").alias("svc"),
                 F.sum("total_revenue_usd").alias("rev")))
    total = sums.agg(F.sum("rev").alias("company"))
    customer = tables["dim_customer"].select("customer_id", "customer_name", "segment", "industry", "region_id")
    region = tables["dim_region"].select("region_id", "region_name")
    described = (sums.join(customer, "customer_id")
                 .join(region, "region_id", "left")
                 .crossJoin(total))
    ranked = global_row_number(
        described, [F.col("rev").desc(), F.col("customer_id").asc()], "revenue_rank")
    return ranked.select(
        "revenue_rank", "customer_id", "customer_name", "segment", "industry", "region_name",
        money("sub").alias("subscription_revenue_ttm_usd"),
        money("svc").alias("services_revenue_ttm_usd"),
        money("rev").alias("revenue_ttm_usd"),
        ratio("rev", "company").alias("revenue_share"))


def customer_concentration(customer_revenue: DataFrame, tables,
                           cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top customers by trailing-twelve-month revenue with their share of all revenue.

    The share's denominator is every customer's revenue, taken before the cut.
    """
    sums = (_in_window(customer_revenue, cfg.ttm_window)
            .groupBy("customer_id").agg(F.sum("total_revenue_usd").alias("rev")))
    total = sums.agg(F.sum("rev").alias("company"))
    top = top_k(sums, [F.col("rev").desc(), F.col("customer_id").asc()],
                cfg.top_customers, "revenue_rank")
    customer = tables["dim_customer"].select("customer_id", "customer_name", "segment")
    return (top.join(customer, "customer_id").crossJoin(total)
            .orderBy("revenue_rank")
            .select("revenue_rank", "customer_id", "customer_name", "segment",
                    money("rev").alias("revenue_ttm_usd"),
                    ratio("rev", "company").alias("revenue_share")))


def segment_mix(customer_revenue: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing-twelve-month revenue and closing ARR by segment, with shares."""
    rows = _in_window(customer_revenue, cfg.ttm_window)
    closing = F.col("month_start") == date_lit(cfg.closing_month)
    sums = rows.groupBy("segment").agg(
        F.sum("total_revenue_usd").alias("rev"),
        sum_where(closing, "ending_arr_usd").alias("arr"),
        F.count_distinct("customer_id").alias("customer_count"))
    totals = sums.agg(F.sum("rev").alias("all_rev"), F.sum("arr").alias("all_arr"))
    return sums.crossJoin(totals).select(
        "segment",
        money("rev").alias("revenue_usd"),
        ratio("rev", "all_rev").alias("revenue_share"),
        money("arr").alias("closing_arr_usd"),
        ratio("arr", "all_arr").alias("arr_share"),
        F.col("customer_count").cast("bigint"))


def segment_revenue_vs_prior_year(customer_revenue: DataFrame,
                                  cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue per segment against the same half of the prior year."""
    month = F.col("month_start")
    (cur_start, cur_end), (pri_start, pri_end) = cfg.ytd_window, cfg.prior_ytd_window
    current = month.between(date_lit(cur_start), date_lit(cur_end))
    prior = month.between(date_lit(pri_start), date_lit(pri_end))
    sums = (customer_revenue.where(current | prior).groupBy("segment").agg(
        sum_where(prior, "total_revenue_usd").alias("prior"),
        sum_where(current, "total_revenue_usd").alias("current"),
        sum_where(current, "subscription_revenue_usd").alias("sub"),
        sum_where(current, "services_revenue_usd").alias("svc")))
    change = F.col("current") - F.col("prior")
    return sums.select(
        "segment",
        money("prior").alias("h1_2025_revenue_usd"),
        money("current").alias("h1_2026_revenue_usd"),
        money(change).alias("change_usd"),
        ratio(change, "prior").alias("change_pct"),
        money("sub").alias("h1_2026_subscription_usd"),
        money("svc").alias("h1_2026_services_usd"))


def churned_customers(mrr: DataFrame, customer: DataFrame,
                      cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers whose churned MRR in a first-half month is positive, with the ARR lost."""
    churn = (_in_window(mrr, cfg.ytd_window)
             .groupBy("customer_id", "month_start")
             .agg(F.sum("churn_mrr_usd").alias("churn"))
             .where(F.col("churn") > 0))
    return (churn.join(customer.select("customer_id", "customer_name", "segment"), "customer_id", "left")
            .select("customer_id", "month_start", "customer_name", "segment",
                    money(F.col("churn") * 12).alias("churn_arr_usd")))


def net_revenue_retention(mrr: DataFrame) -> DataFrame:
    """Trailing-twelve-month net and gross revenue retention per month.

    The base is every customer with a positive balance twelve months
    earlier; retained ARR is the same customers' ARR now (expansion in,
    contraction and churn out, new customers excluded), and gross retained
    ARR caps each customer at its starting ARR. Balances are the month's
    summed ending MRR, negative as zero, missing as zero.
    """
    balances = (mrr.groupBy("customer_id", "month_start")
                .agg(F.sum("ending_mrr_usd").alias("balance"))
                .withColumn("balance", F.greatest(F.col("balance"), zero_money())))
    months = mrr.select("month_start").distinct()
    base = (balances.where(F.col("balance") > 0)
            .select("customer_id", F.add_months("month_start", 12).alias("month_start"),
                    F.col("balance").alias("then")))
    now = balances.select("customer_id", "month_start", F.col("balance").alias("now"))
    joined = (base.join(months, "month_start")
              .join(now, ["customer_id", "month_start"], "left")
              .withColumn("now", F.coalesce(F.col("now"), zero_money())))
    sums = joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("base_customers"),
        F.sum("then").alias("then"), F.sum("now").alias("now"),
        F.sum(F.least(F.col("now"), F.col("then"))).alias("kept"))
    return sums.select(
        "month_start", F.col("base_customers").cast("bigint"),
        money(F.col("then") * 12).alias("starting_arr_usd"),
        money(F.col("now") * 12).alias("retained_arr_usd"),
        money(F.col("kept") * 12).alias("gross_retained_arr_usd"),
        ratio("now", "then").alias("net_revenue_retention"),
        ratio("kept", "then").alias("gross_revenue_retention"))


def customer_cohort_retention(mrr: DataFrame) -> DataFrame:
    """ARR and customers retained by start cohort and months since start.

    A customer's cohort is its first month with a positive balance (summed
    ending MRR, negative as zero). Balances are summed per cohort and age
    from the rows that exist, so no customer-by-month grid is built; only
    the small cohort-by-age grid is filled with zeros for ages where every
    customer of a cohort has gone.
    """
    balances = (mrr.groupBy("customer_id", "month_start")
                .agg(F.sum("ending_mrr_usd").alias("balance"))
                .withColumn("balance", F.greatest(F.col("balance"), zero_money())))
    cohorts = (balances.where(F.col("balance") > 0).groupBy("customer_id")
               .agg(F.min("month_start").alias("cohort_month")))
    aged = (balances.join(cohorts, "customer_id")
            .where(F.col("month_start") >= F.col("cohort_month"))
            .withColumn("months_since_start",
                        F.months_between("month_start", "cohort_month").cast("int")))
    sizes = (aged.where(F.col("months_since_start") == 0).groupBy("cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_customers"), F.sum("balance").alias("start")))
    retained = aged.groupBy("cohort_month", "months_since_start").agg(
        F.sum("balance").alias("retained"), F.count_if(F.col("balance") > 0).alias("active"))
    last = mrr.agg(F.max("month_start").alias("last_month"))
    grid = sizes.crossJoin(last).withColumn(
        "months_since_start",
        F.explode(F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))))
    joined = grid.join(retained, ["cohort_month", "months_since_start"], "left")
    kept = F.coalesce(F.col("retained"), zero_money())
    active = F.coalesce(F.col("active"), F.lit(0))
    return joined.select(
        "cohort_month", "months_since_start", F.col("cohort_customers").cast("bigint"),
        money(F.col("start") * 12).alias("starting_arr_usd"),
        money(kept * 12).alias("retained_arr_usd"),
        active.cast("bigint").alias("active_customers"),
        ratio(kept, "start").alias("arr_retention"),
        F.round(active / F.col("cohort_customers"), 4).alias("logo_retention"))


def renewals_due(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closing ARR that comes up for renewal in the next twelve months, by month, segment and risk tier.

    A renewal month outside 1 to 12 gives no due month. The company total is
    taken over the grouped rows, a few per month.
    """
    closing = (tables["fact_subscription_mrr"].where(F.col("month_start") == date_lit(cfg.closing_month))
               .groupBy("customer_id").agg((F.sum("ending_mrr_usd") * 12).alias("arr")).where("arr > 0"))
    customer = tables["dim_customer"].select("customer_id", "segment", "credit_risk_tier", "renewal_month")
    months_ahead = F.pmod(F.col("renewal_month") - cfg.closing_month.month - 1, F.lit(12)) + 1
    due = F.when(F.col("renewal_month").between(1, 12), F.add_months(date_lit(cfg.closing_month), months_ahead))
    sums = (closing.join(customer, "customer_id").withColumn("due_month", due)
            .groupBy("due_month", "segment", "credit_risk_tier")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("arr").alias("arr")))
    return sums.crossJoin(sums.agg(F.sum("arr").alias("company"))).select(
        "due_month", "segment", "credit_risk_tier", "customer_count",
        money("arr").alias("closing_arr_usd"), ratio("arr", "company").alias("arr_share"))


def revenue_change_bridge(customer_revenue: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue against the prior year by what became of each customer, per stream and segment.

    A subscription customer without closing ARR is lost even if it still had
    revenue this year.
    """
    month = F.col("month_start")
    now, before = (month.between(*map(date_lit, window)) for window in (cfg.ytd_window, cfg.prior_ytd_window))
    streams = {"Subscription": "subscription_revenue_usd", "Services": "services_revenue_usd"}
    halves = customer_revenue.where(now | before).groupBy("customer_id", "segment").agg(
        sum_where(month == date_lit(cfg.closing_month), "ending_arr_usd").alias("closing_arr"),
        *[sum_where(when, column).alias(f"{half}_{stream}") for stream, column in streams.items()
          for half, when in (("prior", before), ("current", now))])
    per_stream = halves.select("segment", F.inline(F.array(*[F.struct(
        F.lit(stream).alias("revenue_stream"), F.col(f"prior_{stream}").alias("prior"),
        F.col(f"current_{stream}").alias("current"),
        ((F.col("closing_arr") == 0) if stream == "Subscription" else F.lit(False)).alias("ended"))
        for stream in streams])))
    prior, current = F.col("prior"), F.col("current")
    driver = (F.when(prior == 0, "New").when((current == 0) | F.col("ended"), "Lost")
              .when(current > prior, "Growth").when(current < prior, "Decline").otherwise("Unchanged"))
    return (per_stream.where((prior != 0) | (current != 0)).groupBy("revenue_stream", "segment", driver.alias("driver"))
            .agg(F.count(F.lit(1)).alias("customer_count"), money(F.sum(prior)).alias(f"h1_{cfg.prior_year}_revenue_usd"),
                 money(F.sum(current)).alias(f"h1_{cfg.plan_year}_revenue_usd"),
                 money(F.sum(current - prior)).alias("change_usd")))


def customer_survival(customer: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of customers still active by months since contract start, per segment.

    Customers who are still there count as at risk up to their own age and
    never as lost (the product-limit estimate). Customers are counted by age
    first, so each segment is one short series.
    """
    closing = date_lit(cfg.closing_month)
    lost = F.coalesce(F.col("churn_month") <= closing, F.lit(False))
    end = F.when(lost, F.col("churn_month")).otherwise(closing)
    age = 12 * (F.year(end) - F.year("contract_start_month")) + F.month(end) - F.month("contract_start_month")
    ages = (customer.select("segment", age.cast("int").alias("age_months"), lost.alias("lost"),
                            (end >= F.col("contract_start_month")).alias("valid")).where("valid")
            .groupBy("segment", "age_months").agg(F.count(F.lit(1)).alias("left"), F.count_if("lost").alias("churned")))
    every_age = ages.groupBy("segment").agg(F.max("age_months").alias("longest")).select(
        "segment", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("age_months"))
    onward = Window.partitionBy("segment").orderBy(F.desc("age_months"))
    so_far = Window.partitionBy("segment").orderBy("age_months")
    table = every_age.join(ages, ["segment", "age_months"], "left").fillna(0, ["left", "churned"]).select(
        "segment", "age_months", F.sum("left").over(onward).alias("at_risk"), "churned")
    stayed = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return table.select("segment", "age_months", "at_risk", "churned",
                        F.aggregate(stayed, F.lit(1.0), lambda share, month: share * month).alias("survival_rate"))
