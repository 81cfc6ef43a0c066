"""Project financials: cost progress, margin and fade, WIP, change orders, backlog,
cost by code and the monthly cost and billing curves.

Facts are aggregated to one row per project before any join, so each join is
between project-grain tables and no fact row fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.calendar import key_to_date, last_day_of, month_ends, month_index
from jobledger.operators.keys import rank_desc
from jobledger.params import Params


def _zero(c: str, dtype: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


def project_cost_progress(dim_proj: DataFrame, f_budget: DataFrame, f_cost: DataFrame) -> DataFrame:
    budget = f_budget.groupBy("project_key").agg(
        F.sum("original_budget").alias("original_budget_cost"),
        F.sum("approved_co_budget").alias("approved_co_budget"),
        F.sum("revised_budget").alias("revised_budget_cost"),
        F.sum("estimate_to_complete").alias("cost_to_complete"))
    actual = f_cost.groupBy("project_key").agg(F.sum("actual_cost").alias("actual_cost_to_date"))
    df = (dim_proj.select("project_key", "project_id", "project_name", "business_unit", "status")
          .join(budget, "project_key").join(actual, "project_key", "left"))
    acd = F.coalesce(F.col("actual_cost_to_date"), F.lit(0).cast("decimal(28,2)"))
    eac = acd + F.col("cost_to_complete")
    pct = F.when(eac > 0, F.least(F.lit(1.0), acd.cast("double") / eac.cast("double")))
    return df.select("project_id", "project_name", "business_unit", "status", "original_budget_cost",
                     "approved_co_budget", "revised_budget_cost", acd.alias("actual_cost_to_date"),
                     "cost_to_complete", eac.alias("estimated_cost_at_completion"), pct.alias("pct_complete"))


def project_margin(progress: DataFrame, dim_proj: DataFrame, f_co: DataFrame) -> DataFrame:
    approved = (f_co.where(F.col("status") == "Approved").groupBy("project_key")
                .agg(F.sum("amount").alias("approved_co_revenue")))
    proj = dim_proj.select("project_key", "project_id", "original_contract_value",
                           F.col("original_margin_pct").alias("bid_margin_pct"))
    df = progress.select("project_id", "status", "estimated_cost_at_completion").join(proj, "project_id")
    df = df.join(approved, "project_key", "left").withColumn(
        "approved_co_revenue", F.coalesce(F.col("approved_co_revenue"), F.lit(0).cast("decimal(28,2)")))
    rcv = F.col("original_contract_value") + F.col("approved_co_revenue")
    df = df.withColumn("revised_contract_value", rcv)
    df = df.withColumn("projected_profit", F.col("revised_contract_value") - F.col("estimated_cost_at_completion"))
    df = df.withColumn("projected_margin_pct", F.when(
        F.col("revised_contract_value") != 0,
        F.col("projected_profit").cast("double") / F.col("revised_contract_value").cast("double")))
    gap = F.col("bid_margin_pct") - F.col("projected_margin_pct")
    df = df.withColumn("margin_fade_pts", F.round(gap * 100, 2)).withColumn(
        "margin_fade_dollars", gap * F.col("revised_contract_value").cast("double"))
    active = F.col("status") == "Active"
    fading = active & (F.col("margin_fade_dollars") > 0)
    total = df.agg(F.sum(F.when(fading, F.col("margin_fade_dollars"))).alias("__total_fade"))
    df = df.crossJoin(F.broadcast(total)).withColumn(
        "share_of_fade", F.when(fading, F.col("margin_fade_dollars") / F.col("__total_fade")))
    ranked = rank_desc(df.where(active).select("project_id", "margin_fade_dollars"), "margin_fade_dollars",
                       "fade_rank").select("project_id", "fade_rank")
    df = df.join(ranked, "project_id", "left")
    return df.select("project_id", "status", "original_contract_value", "approved_co_revenue",
                     "revised_contract_value", "estimated_cost_at_completion", "bid_margin_pct",
                     "projected_profit", "projected_margin_pct", "margin_fade_pts", "margin_fade_dollars",
                     "share_of_fade", F.col("fade_rank").cast("int"))


def project_wip(margin: DataFrame, progress: DataFrame, dim_proj: DataFrame, f_billing: DataFrame,
                p: Params) -> DataFrame:
    billed = f_billing.groupBy("project_key").agg(F.sum("gross_billed").alias("billed_to_date"),
                                                  F.sum("retainage_held").alias("retainage_held"))
    keys = dim_proj.select("project_key", "project_id")
    df = (margin.select("project_id", "status", "revised_contract_value")
          .join(progress.select("project_id", "pct_complete"), "project_id")
          .join(keys, "project_id").join(billed, "project_key", "left"))
    earned = F.col("pct_complete") * F.col("revised_contract_value").cast("double")
    df = df.select("project_id", "status", "revised_contract_value", "pct_complete",
                   earned.alias("earned_revenue"), _zero("billed_to_date", "decimal(28,2)"),
                   _zero("retainage_held", "decimal(28,2)"))
    over = F.col("billed_to_date").cast("double") - F.col("earned_revenue")
    df = df.withColumn("over_under_billing", over).withColumn(
        "over_under_pct_of_contract",
        F.when(F.col("revised_contract_value") != 0,
               F.col("over_under_billing") / F.col("revised_contract_value").cast("double")))
    pct = F.col("over_under_pct_of_contract")
    position = (F.when(F.col("status") != "Active", "Closed")
                .when(F.col("status").isNull(), "Closed")
                .when(pct > p.balance_threshold, "Over-billed")
                .when(pct < -p.balance_threshold, "Under-billed")
                .otherwise("Balanced"))
    return df.withColumn("billing_position", position)


def change_order_exposure(margin: DataFrame, dim_proj: DataFrame, f_co: DataFrame) -> DataFrame:
    st = F.col("status")
    pending, approved = st == "Pending", st == "Approved"
    agg = f_co.groupBy("project_key").agg(
        F.count_if(pending).alias("pending_co_count"),
        F.sum(F.when(pending, F.col("amount"))).alias("pending_co_revenue"),
        F.sum(F.when(pending, F.col("estimated_cost"))).alias("pending_co_cost_at_risk"),
        F.max(F.when(pending, F.col("age_days"))).alias("oldest_pending_age_days"),
        F.avg(F.when(pending, F.col("age_days"))).alias("__avg_age"),
        F.count_if(approved).alias("approved_co_count"),
        F.sum(F.when(approved, F.col("amount"))).alias("approved_co_revenue"),
        F.count_if(st == "Rejected").alias("rejected_co_count"),
        F.avg("cycle_days").alias("__avg_cycle"))
    df = (margin.select("project_id", "status", "revised_contract_value")
          .join(dim_proj.select("project_key", "project_id"), "project_id")
          .join(agg, "project_key", "left"))
    rev = F.coalesce(F.col("pending_co_revenue"), F.lit(0).cast("decimal(28,2)"))
    return df.select(
        "project_id", "status",
        F.coalesce(F.col("pending_co_count"), F.lit(0)).cast("bigint").alias("pending_co_count"),
        rev.alias("pending_co_revenue"),
        _zero("pending_co_cost_at_risk", "decimal(28,2)"),
        F.col("oldest_pending_age_days").cast("int").alias("oldest_pending_age_days"),
        F.round(F.col("__avg_age"), 0).cast("double").alias("avg_pending_age_days"),
        F.when(F.col("revised_contract_value") != 0,
               rev.cast("double") / F.col("revised_contract_value").cast("double")).alias("pending_pct_of_contract"),
        F.coalesce(F.col("approved_co_count"), F.lit(0)).cast("bigint").alias("approved_co_count"),
        _zero("approved_co_revenue", "decimal(28,2)"),
        F.coalesce(F.col("rejected_co_count"), F.lit(0)).cast("bigint").alias("rejected_co_count"),
        F.round(F.col("__avg_cycle"), 1).cast("double").alias("avg_approval_cycle_days"))


def backlog_active_jobs(wip: DataFrame, dim_proj: DataFrame) -> DataFrame:
    df = wip.where(F.col("status") == "Active").join(
        dim_proj.select("project_id", "project_name", "business_unit"), "project_id")
    amount = F.greatest(F.col("revised_contract_value").cast("double") - F.col("earned_revenue"), F.lit(0.0))
    amount = F.when(F.col("earned_revenue").isNotNull(), amount)
    return df.select(F.lit("Active project").alias("backlog_source"), F.col("project_id").alias("reference_id"),
                     F.col("project_name").alias("reference_name"), "business_unit",
                     amount.alias("backlog_amount"))


def project_cost_by_code(f_budget: DataFrame, f_cost: DataFrame, dim_proj: DataFrame,
                         dim_code: DataFrame) -> DataFrame:
    actual = f_cost.groupBy("project_key", "cost_code_key").agg(F.sum("actual_cost").alias("actual_cost"))
    df = (f_budget.join(actual, ["project_key", "cost_code_key"], "left")
          .join(dim_proj.select("project_key", "project_id"), "project_key")
          .join(dim_code.select("cost_code_key", "cost_code", "cost_code_name", "category"),
                "cost_code_key"))
    ac = F.coalesce(F.col("actual_cost"), F.lit(0).cast("decimal(28,2)"))
    eac = ac + F.col("estimate_to_complete")
    return df.select("budget_line_id", "project_id", "cost_code", "cost_code_name", "category",
                     "original_budget", "revised_budget", ac.alias("actual_cost"), "estimate_to_complete",
                     eac.alias("estimated_cost_at_completion"),
                     (eac - F.col("revised_budget")).alias("forecast_variance"))


def _s_curve(u: F.Column) -> F.Column:
    return F.lit(3.0) * F.pow(u, 2) - F.lit(2.0) * F.pow(u, 3)


def _monthly_cost(f_cost: DataFrame, dim_proj: DataFrame) -> DataFrame:
    """Cost per project and month of posting, summed before meeting the month spine."""
    return (f_cost.groupBy("project_key", F.last_day(key_to_date("date_key")).alias("month_end"))
            .agg(F.sum("actual_cost").alias("__amt")))


def cost_restatement_history(postings: DataFrame) -> DataFrame:
    """How the cost of a project's month grew as later exports added postings to it.

    `postings` are staged costs with the `extracted_at` of their raw rows. A row is a month of exports that
    added something: what it added, and what was known of the month's cost after it.
    """
    added = postings.groupBy("project_id", "period", F.last_day("extracted_at").alias("extract_month")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(28,2)").alias("amount_added"))
    until = Window.partitionBy("project_id", "period").orderBy("extract_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("amount_known", F.sum("amount_added").over(until).cast("decimal(38,2)"))


def project_cost_curve(progress: DataFrame, dim_proj: DataFrame, f_cost: DataFrame, p: Params) -> DataFrame:
    as_of = F.lit(p.as_of)
    proj = (progress.select("project_id", "status", "revised_budget_cost", "actual_cost_to_date",
                            "cost_to_complete", "estimated_cost_at_completion")
            .join(dim_proj.select("project_id", "project_key", "start_date", "planned_end_date"), "project_id")
            .where(F.col("start_date").isNotNull() & F.col("planned_end_date").isNotNull()))
    spine = proj.select("*", F.posexplode(month_ends(F.col("start_date"), F.col("planned_end_date")))
                        .alias("__k0", "month_end"))
    n = month_index("planned_end_date") - month_index("start_date") + 1
    spine = spine.withColumn("month_number", (F.col("__k0") + 1).cast("int")).withColumn("__n", n)
    # s0: the curve at the count of spine months on or before the as-of date.
    as_of_in = F.lit(1 if p.as_of == last_day_of(p.as_of) else 0)
    n_before = F.greatest(F.least(month_index(as_of) - month_index("start_date") + as_of_in, F.col("__n")),
                          F.lit(0))
    spine = spine.withColumn("__u", F.col("month_number") / F.col("__n")).withColumn(
        "__s0", _s_curve(n_before / F.col("__n")))
    monthly = _monthly_cost(f_cost, dim_proj)
    df = spine.join(monthly, ["project_key", "month_end"], "left")
    run = Window.partitionBy("project_key").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("__amt"), F.lit(0).cast("decimal(28,2)"))).over(run)
    df = df.withColumn("__cum", cum)
    s = _s_curve(F.col("__u"))
    past = F.col("month_end") <= as_of
    actual_cum = F.when(past, F.round(F.col("__cum"), 2))
    forecast_later = (F.when(F.col("status") == "Completed", F.round(F.col("actual_cost_to_date").cast("double"), 2))
                      .when(F.col("__s0") != 1,
                            F.round(F.col("actual_cost_to_date").cast("double")
                                    + F.col("cost_to_complete").cast("double") * (s - F.col("__s0"))
                                    / (F.lit(1.0) - F.col("__s0")), 2)))
    forecast = F.when(past, F.round(F.col("__cum"), 2).cast("double")).otherwise(forecast_later)
    return df.select("project_id", "month_end", "month_number",
                     F.round(F.col("revised_budget_cost").cast("double") * s, 2).alias("budget_cum"),
                     actual_cum.cast("decimal(38,2)").alias("actual_cum"),
                     forecast.alias("forecast_cum"),
                     F.round(F.col("estimated_cost_at_completion"), 2).cast("decimal(38,2)").alias("eac"))


def project_billing_curve(wip: DataFrame, progress: DataFrame, dim_proj: DataFrame, f_cost: DataFrame,
                          f_billing: DataFrame, p: Params) -> DataFrame:
    as_of = F.lit(p.as_of)
    proj = (wip.select("project_id", "revised_contract_value")
            .join(progress.select("project_id", "estimated_cost_at_completion"), "project_id")
            .join(dim_proj.select("project_id", "project_key", "start_date", "planned_end_date"), "project_id")
            .where(F.col("start_date").isNotNull() & F.col("planned_end_date").isNotNull()))
    end = F.least(F.col("planned_end_date"), as_of)
    spine = proj.select("*", F.explode(month_ends(F.col("start_date"), end)).alias("month_end"))
    cost = _monthly_cost(f_cost, dim_proj).withColumnRenamed("__amt", "__cost")
    # Only billings that close a month belong to the curve.
    bill = (f_billing.groupBy("project_key", key_to_date("date_key").alias("month_end"))
            .agg(F.sum("gross_billed").alias("__bill")))
    df = spine.join(cost, ["project_key", "month_end"], "left").join(bill, ["project_key", "month_end"], "left")
    run = Window.partitionBy("project_key").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    cost_cum = F.sum(F.coalesce(F.col("__cost"), F.lit(0).cast("decimal(28,2)"))).over(run)
    bill_cum = F.sum(F.coalesce(F.col("__bill"), F.lit(0).cast("decimal(28,2)"))).over(run)
    df = df.withColumn("__cc", cost_cum).withColumn("__bc", bill_cum)
    eac = F.col("estimated_cost_at_completion")
    earned = F.when((eac != 0) & eac.isNotNull(),
                    F.round(F.least(F.lit(1.0), F.col("__cc").cast("double") / eac.cast("double"))
                            * F.col("revised_contract_value").cast("double"), 2))
    return df.select("project_id", "month_end",
                     F.round(F.col("__cc"), 2).cast("decimal(38,2)").alias("cost_cum"),
                     F.round(F.col("__bc"), 2).cast("decimal(38,2)").alias("billed_cum"),
                     earned.alias("earned_cum"))


def project_schedule_variance(progress: DataFrame, curve: DataFrame, p: Params) -> DataFrame:
    at = (curve.where(F.col("month_end") <= F.lit(p.as_of)).groupBy("project_id")
          .agg(F.max_by("budget_cum", "month_end").alias("__bc")))
    df = progress.select("project_id", "status", "revised_budget_cost", "pct_complete").join(at, "project_id", "left")
    planned = F.when(F.col("revised_budget_cost") != 0,
                     F.col("__bc") / F.col("revised_budget_cost").cast("double"))
    df = df.withColumn("planned_pct_complete", planned)
    var = F.round((F.col("pct_complete") - F.least(F.col("planned_pct_complete"), F.lit(1.0))) * 100, 1)
    var = F.when(F.col("planned_pct_complete").isNotNull() & F.col("pct_complete").isNotNull(), var)
    return df.select("project_id", "status", "planned_pct_complete", "pct_complete",
                     var.alias("schedule_variance_pts"))


def change_order_detail(f_co: DataFrame, dim_proj: DataFrame) -> DataFrame:
    df = f_co.join(dim_proj.select("project_key", "project_id"), "project_key")
    return df.select("project_id", "change_order_id", "co_number", "status", "reason", "description",
                     key_to_date("submitted_date_key").alias("submitted_date"),
                     key_to_date("decision_date_key").alias("decision_date"), "amount", "estimated_cost",
                     "age_days", "cycle_days")
