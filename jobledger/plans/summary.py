"""The wide project summary and the one-row portfolio KPIs.

Every input is already one row per project (or is aggregated to it first), so
the summary is a chain of one-to-one joins on project_id and never fans out.
The KPIs are computed by `kpis_from_feeds` over a handful of feeds, so the
same code recomputes them over the rows a scoped role may see.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.together import together
from jobledger.params import Params
from jobledger.plans.sales import OPEN_STAGES
from jobledger.sources.layers import settled


def _project_open_items(ap: DataFrame, ar: DataFrame) -> tuple[DataFrame, DataFrame]:
    overdue = F.col("days_past_due") > 0
    ap_p = ap.groupBy("project_id").agg(
        F.sum("amount_open").alias("ap_open"),
        F.sum(F.when(overdue, F.col("amount_open"))).alias("ap_overdue"),
        F.sum(F.when(F.col("is_held"), F.col("amount_open"))).alias("ap_held"),
        F.sum(F.when(F.col("days_past_due") > 90, F.col("amount_open"))).alias("ap_over_90"))
    ar_p = ar.groupBy("project_id").agg(
        F.sum("amount_open").alias("ar_open"),
        F.sum(F.when(overdue, F.col("amount_open"))).alias("ar_overdue"),
        F.sum(F.when(F.col("days_past_due") > 90, F.col("amount_open"))).alias("ar_over_90"))
    return ap_p, ar_p


# Figures of exports that not every folder has: the exports, the metric that reads them and its columns in the summary.
OPTIONAL_FIGURES = [
    (["rfis"], "rfi_by_project", {"open": "rfis_open", "overdue": "rfis_overdue", "mean_days_to_answer": "rfi_mean_days_to_answer"}),
    (["submittals"], "submittal_by_project", {"pending": "submittals_pending", "overdue": "submittals_overdue"}),
    (["schedule_milestones"], "schedule_by_project", {"late": "milestones_late", "open_slip_days": "milestone_slip_days"}),
    (["equipment", "equipment_usage"], "equipment_by_project",
     {"days_used": "equipment_days_used", "charged_cost": "equipment_cost", "idle_cost": "equipment_idle_cost"}),
    (["commitments", "subcontract_pay_apps"], "retainage_payable", {"retainage_payable_to_subs": "retainage_payable_to_subs"}),
]


def _optional_figures(w) -> list[DataFrame]:
    return [getattr(w, metric).select("project_id", *[F.col(c).alias(name) for c, name in columns.items()])
            for exports, metric, columns in OPTIONAL_FIGURES if all(map(w.has, exports))]


def project_summary(w) -> DataFrame:
    dim = w.dim_project
    emp = w.dim_employee.select(F.col("employee_key").alias("pm_employee_key"),
                                F.col("full_name").alias("project_manager"))
    base = (dim.select("project_id", "project_name", "business_unit", "status", "pm_employee_key", "start_date",
                       "planned_end_date", "original_contract_value", "original_margin_pct")
            .join(emp, "pm_employee_key", "left").drop("pm_employee_key"))
    prog = w.project_cost_progress.select("project_id", "original_budget_cost", "revised_budget_cost",
                                          "actual_cost_to_date", "cost_to_complete",
                                          "estimated_cost_at_completion", "pct_complete")
    margin = w.project_margin.select("project_id", "approved_co_revenue", "revised_contract_value",
                                     "bid_margin_pct", "projected_profit", "projected_margin_pct",
                                     "margin_fade_pts", "margin_fade_dollars", "share_of_fade", "fade_rank")
    wip = w.project_wip.select("project_id", "earned_revenue", "billed_to_date", "retainage_held",
                               "over_under_billing", "over_under_pct_of_contract", "billing_position")
    co = w.change_order_exposure.select("project_id", "pending_co_count", "pending_co_revenue",
                                        "pending_co_cost_at_risk", "oldest_pending_age_days",
                                        "avg_pending_age_days", "pending_pct_of_contract", "approved_co_count",
                                        "rejected_co_count", "avg_approval_cycle_days")
    safety = w.safety_by_project.select("project_id", "hours_all", "incidents_all", "recordables_all", "trir_all",
                                        "hours_12m", "incidents_12m", "recordables_12m", "trir_12m",
                                        "peak_incidents_in_window", "peak_window_start",
                                        F.col("is_cluster").alias("safety_cluster"))
    proc = w.project_procurement.select(
        "project_id", "po_ordered_to_date", "po_received_value", "po_invoiced_value", "open_order_value",
        "open_lines", F.col("overdue_open_lines").alias("po_overdue_lines"),
        F.col("overdue_open_amount").alias("po_overdue_amount"), "long_lead_open_lines",
        F.col("on_time_rate").alias("po_on_time_rate"))
    ap_p, ar_p = _project_open_items(w.ap_open_items, w.ar_open_items)
    ret = w.retainage_receivable.select("project_id", "retainage_receivable_from_owner")
    sched = w.project_schedule_variance.select("project_id", "planned_pct_complete", "schedule_variance_pts")
    backlog = w.backlog_active_jobs.select(F.col("reference_id").alias("project_id"),
                                           F.col("backlog_amount").alias("backlog_remaining"))
    # Each of these groups or joins longer tables. They are written first, since one task would hold all of them at once.
    figures = [co, safety, proc, ap_p, ar_p, ret, sched, backlog, *_optional_figures(w)]
    df = base
    for part in [prog, margin, wip, *together([lambda part=part: settled(part) for part in figures])]:
        df = df.join(part, "project_id", "left")
    z = F.lit(0).cast("decimal(38,2)")
    for c in ["ap_open", "ap_overdue", "ap_held", "ap_over_90", "ar_open", "ar_overdue", "ar_over_90"]:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("decimal(38,2)"), z))
    return df


@dataclass
class Feeds:
    """The rows the KPIs read; a role's scope filters each of them."""

    summary: DataFrame
    po_lines: DataFrame
    match_exceptions: DataFrame
    ap_items: DataFrame
    ar_items: DataFrame


def feeds(w) -> Feeds:
    return Feeds(w.project_summary, w.po_line_status, w.three_way_match_exceptions, w.ap_open_items,
                 w.ar_open_items)


def _with_fade_within(s: DataFrame, by: list[str]) -> DataFrame:
    """Rank and share of each project's margin fade among the active projects of its group."""
    if not by:
        return s.withColumns({"__fade_rank": F.col("fade_rank"), "__share_of_fade": F.col("share_of_fade")})
    dollars = F.col("margin_fade_dollars")
    fading = s.where((F.col("status") == "Active") & (dollars > 0))
    totals = fading.groupBy(*by).agg(F.sum(dollars).alias("__total"))
    # Only the first ranks count, so Spark cuts each group down before it shuffles.
    top = (fading.select("project_id", *by, dollars)
           .withColumn("__fade_rank", F.rank().over(Window.partitionBy(*by).orderBy(dollars.desc())))
           .where(F.col("__fade_rank") <= 3).join(totals, by)
           .select("project_id", "__fade_rank", (dollars / F.col("__total")).alias("__share_of_fade")))
    return s.join(top, "project_id", "left")


def kpis_from_feeds(f: Feeds, p: Params, by: Sequence[str] = ()) -> DataFrame:
    """Portfolio KPIs: one row, or one row per value of the `by` columns every feed carries.

    Margin, change-order, WIP and schedule figures cover Active jobs;
    procurement, payables, receivables and safety cover every project. Each
    feed is aggregated on its own and the one-row (or one-row-per-group)
    results are put side by side, so no feed row meets another.
    """
    by = list(by)
    s = f.summary
    active = F.col("status") == "Active"

    def a(c):
        return F.when(active, F.col(c))

    s = _with_fade_within(s, by)
    proj = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(active).alias("active_projects"),
        F.sum(a("revised_contract_value")).alias("active_contract_value"),
        F.sum(a("estimated_cost_at_completion")).alias("active_eac"),
        F.sum(a("projected_profit")).alias("active_projected_profit"),
        F.sum(F.when(active, F.col("revised_contract_value").cast("double") * F.col("bid_margin_pct")))
        .alias("__bid_profit"),
        F.sum(F.when(active & (F.col("margin_fade_dollars") > 0), F.col("margin_fade_dollars")))
        .alias("total_fade_dollars"),
        F.sum(F.when(active & (F.col("__fade_rank") <= 3), F.coalesce("__share_of_fade", F.lit(0.0))))
        .alias("top3_share_of_fade"),
        F.count_if(active & (F.col("margin_fade_pts") >= p.fade_alert_pts)).alias("fading_jobs"),
        F.sum(a("billed_to_date")).alias("active_billed_to_date"),
        F.sum(a("over_under_billing")).alias("active_net_over_under_billing"),
        F.count_if(F.col("billing_position") == "Over-billed").alias("over_billed_jobs"),
        F.count_if(F.col("billing_position") == "Under-billed").alias("under_billed_jobs"),
        F.sum(a("pending_co_count")).alias("pending_co_count"),
        F.sum(a("pending_co_revenue")).alias("pending_co_revenue"),
        F.sum(a("backlog_remaining")).alias("total_backlog"),
        F.avg(a("schedule_variance_pts")).alias("avg_schedule_variance_pts"),
        F.sum("hours_all").alias("safety_hours"),
        F.sum("incidents_all").alias("incidents"),
        F.sum("recordables_all").alias("recordables"),
        F.sum("hours_12m").alias("safety_hours_12m"),
        F.sum("recordables_12m").alias("recordables_12m"),
        F.count_if(F.col("safety_cluster")).alias("safety_cluster_projects"),
        F.sum(a("retainage_receivable_from_owner")).alias("active_retainage_receivable"),
        *[F.sum(a(c)).alias(f"active_{c}") for c in ("rfis_open", "rfis_overdue", "submittals_overdue", "milestones_late",
                                                     "retainage_payable_to_subs") if c in s.columns],
        *[F.sum(c).alias(c) for c in ("equipment_cost", "equipment_idle_cost") if c in s.columns],
    )
    proj = proj.select(
        "*",
        F.when(F.col("active_contract_value") != 0, F.col("active_projected_profit").cast("double")
               / F.col("active_contract_value").cast("double")).alias("portfolio_projected_margin"),
        F.when(F.col("active_contract_value") != 0, F.col("__bid_profit")
               / F.col("active_contract_value").cast("double")).alias("portfolio_bid_margin"),
        F.when(F.col("safety_hours") > 0, F.col("recordables") * 200000
               / F.col("safety_hours").cast("double")).alias("trir_all"),
        F.when(F.col("safety_hours_12m") > 0, F.col("recordables_12m") * 200000
               / F.col("safety_hours_12m").cast("double")).alias("trir_12m"),
    ).drop("__bid_profit")
    st = F.col("status")
    po = f.po_lines.groupBy(*by).agg(
        F.count_if(F.col("is_open")).alias("open_po_lines"),
        F.count_if(F.col("is_overdue_open")).alias("overdue_po_lines"),
        F.sum(F.when(F.col("is_overdue_open"), F.col("ordered_amount"))).alias("overdue_po_amount"),
        F.try_divide(F.count_if((st == "Received") & (F.col("days_late_delivered") <= 0)),
                     F.count_if(st == "Received")).alias("po_on_time_rate"))
    ex = F.col("exception_type")
    tw = f.match_exceptions.groupBy(*by).agg(
        F.count_if(ex == "Received, not invoiced").alias("received_not_invoiced_count"),
        F.sum(F.when(ex == "Received, not invoiced", F.col("exception_amount"))).alias("received_not_invoiced_amount"),
        F.count_if(ex == "Invoiced, not received").alias("invoiced_not_received_count"),
        F.count_if(ex.startswith("Invoice above")).alias("price_exception_count"))
    due = F.col("days_past_due")
    ap = f.ap_items.groupBy(*by).agg(F.sum("amount_open").alias("ap_open"),
                        F.sum(F.when(due > 0, F.col("amount_open"))).alias("ap_overdue"),
                        F.sum(F.when(due > 90, F.col("amount_open"))).alias("ap_over_90"),
                        F.sum(F.when(F.col("is_held"), F.col("amount_open"))).alias("ap_held"))
    ar = f.ar_items.groupBy(*by).agg(F.sum("amount_open").alias("ar_open"),
                        F.sum(F.when(due > 0, F.col("amount_open"))).alias("ar_overdue"),
                        F.sum(F.when(due > 90, F.col("amount_open"))).alias("ar_over_90"))
    out = proj
    for part in (po, tw, ap, ar):
        # Global aggregates are single rows; grouped ones meet on their group.
        out = out.join(part, by, "left") if by else out.crossJoin(part)
    return out.select(F.lit(p.as_of).alias("as_of_date"), "*")


def portfolio_kpis(w) -> DataFrame:
    """The KPIs of all projects, with those of the sales pipeline and the yard where their exports are present.

    `pipeline_coverage` is the weighted value of open opportunities against the backlog of active jobs.
    """
    out = kpis_from_feeds(feeds(w), w.p)
    if all(map(w.has, ("accounts", "opportunities", "bids"))):
        stage, awarded = F.col("stage"), (F.col("stage") == "Won") & F.col("project_key").isNull()
        is_open = stage.isin(OPEN_STAGES)
        sales = w.fact_opportunity.agg(
            F.count_if(is_open).alias("open_opportunities"), F.sum(F.when(is_open, F.col("weighted_value"))).alias("weighted_pipeline"),
            F.sum(F.when(awarded, F.col("value"))).alias("awarded_unstarted_value"))
        out = out.crossJoin(sales).withColumn("pipeline_coverage", F.try_divide(
            F.col("weighted_pipeline").cast("double"), F.col("total_backlog").cast("double")))
    if w.has("inventory_items"):
        out = out.crossJoin(w.inventory_status.agg(F.sum("on_hand_value").alias("stock_value"),
                                                   F.count_if("below_reorder_point").alias("items_to_reorder")))
    return out
