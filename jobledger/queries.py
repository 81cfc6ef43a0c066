"""Named queries over a folder of raw exports.

Each function takes a SparkSession and the folder holding the exports and
returns a lazy DataFrame; nothing is collected. They are the entry points a
scheduler or notebook calls; the Warehouse does the wiring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.params import Params
from jobledger.plans import pipeline, quality, value_maps
from jobledger.sources.layers import LayerStore, source_name
from jobledger.streaming.costs import start_cost_stream, staged_costs
from jobledger.streaming.source import StreamPlace
from jobledger.streaming.timecards import start_timecard_stream, weekly_hours
from jobledger.plans.warehouse import Warehouse


def warehouse(spark: SparkSession, path: str, params: Params | None = None) -> Warehouse:
    """The warehouse over `path`; with default parameters it is shared by queries in one application."""
    if params is None:
        return Warehouse.shared(spark, path)
    return Warehouse.from_path(spark, path, params)


# ---------------------------------------------------------------- finance
def project_cost_progress(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_cost_progress


def project_margin(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_margin


def project_wip(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_wip


def change_order_exposure(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).change_order_exposure


def backlog_active_jobs(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).backlog_active_jobs


def project_cost_by_code(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_cost_by_code


def project_cost_curve(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_cost_curve


def project_billing_curve(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_billing_curve


def project_schedule_variance(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_schedule_variance


def cost_restatement_history(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).cost_restatement_history


def lookup_gaps(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).lookup_gaps


def change_order_detail(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).change_order_detail


# ---------------------------------------------------------------- metrics read straight off the warehouse

def safety_by_project(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).safety_by_project


def safety_by_bu(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).safety_by_bu


def safety_by_cause(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).safety_by_cause


def safety_detail(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).safety_detail


def po_line_status(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).po_line_status


def vendor_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).vendor_scorecard


def long_lead_watch(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).long_lead_watch


def three_way_match_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).three_way_match_exceptions


def project_procurement(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_procurement


def ap_open_items(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).ap_open_items


def ar_open_items(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).ar_open_items


def aging_summary(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).aging_summary


def retainage_receivable(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).retainage_receivable


# ---------------------------------------------------------------- cleaning maps and vendor names
def clean_dates(spark: SparkSession, path: str) -> DataFrame:
    return value_maps.clean_dates(warehouse(spark, path).raw)


def clean_amounts(spark: SparkSession, path: str) -> DataFrame:
    return value_maps.clean_amounts(warehouse(spark, path).raw)


def clean_codes(spark: SparkSession, path: str) -> DataFrame:
    return value_maps.clean_codes(warehouse(spark, path).raw)


def vendor_match_key(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).vendor_match_keys


def vendor_canonical_map(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).vendor_map


# ---------------------------------------------------------------- staging
def _staged(table: str):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return warehouse(spark, path).staged(table)
    run.__name__ = f"stage_{table}"
    run.__doc__ = f"The staged {table} table: typed, cleaned, rejects removed."
    return run


stage_employees = _staged("employees")
stage_projects = _staged("projects")
stage_budget_lines = _staged("budget_lines")
stage_actual_costs = _staged("actual_costs")
stage_change_orders = _staged("change_orders")
stage_billings = _staged("billings")
stage_timecards = _staged("timecards")
stage_safety_incidents = _staged("safety_incidents")
stage_purchase_orders = _staged("purchase_orders")
stage_po_receipts = _staged("po_receipts")
stage_ap_invoices = _staged("ap_invoices")


def quarantine_rows(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.write_quarantine(warehouse(spark, path), _store(spark, path))


def reject_summary(spark: SparkSession, path: str) -> DataFrame:
    return (pipeline.reject_summary(warehouse(spark, path).quarantine)
            .orderBy(F.col("rejected_rows").desc(), "source_table", "reject_reason"))


def raw_load_audit(spark: SparkSession, path: str) -> DataFrame:
    build = _store(spark, path).build("raw")
    audit = pipeline.load_raw_layer(warehouse(spark, path), build)
    build.publish()
    return audit


# ---------------------------------------------------------------- marts
def _mart(name: str):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return getattr(warehouse(spark, path), name)
    run.__name__ = name
    run.__doc__ = f"The {name} mart table."
    return run


dim_date = _mart("dim_date")
dim_employee = _mart("dim_employee")
dim_project = _mart("dim_project")
fact_cost = _mart("fact_cost")
fact_budget = _mart("fact_budget")
fact_billing = _mart("fact_billing")
fact_change_order = _mart("fact_change_order")
fact_safety = _mart("fact_safety")
fact_hours = _mart("fact_hours")
fact_purchase_order = _mart("fact_purchase_order")
fact_receipt = _mart("fact_receipt")
fact_ap_invoice = _mart("fact_ap_invoice")


# ---------------------------------------------------------------- quality checks
def _check(fn):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return fn(warehouse(spark, path))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


check_unique_keys = _check(quality.check_unique_keys)
check_references = _check(quality.check_references)
check_required = _check(quality.check_required)
check_range = _check(quality.check_range)
check_domain = _check(quality.check_domain)
check_consistency = _check(quality.check_consistency)
rule_breakers = _check(quality.rule_breakers)
check_vendor_map = _check(quality.check_vendor_map)
check_rejects_complete = _check(quality.check_rejects_complete)
check_mart_keys = _check(quality.check_mart_keys)
check_mart_references = _check(quality.check_mart_references)
check_metric_logic = _check(quality.check_metric_logic)
check_metric_reconciliation = _check(quality.check_metric_reconciliation)
calendar_contiguity = _check(quality.calendar_contiguity)
forbidden_columns = _check(quality.forbidden_columns)
business_exceptions = _check(quality.business_exceptions)
raw_profile = _check(quality.raw_profile)
reconcile_rows = _check(quality.reconcile_rows)
reconcile_amounts = _check(quality.reconcile_amounts)
cost_freshness = _check(quality.cost_freshness)


# ---------------------------------------------------------------- summary, alerts and access

def project_summary(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_summary


def portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).portfolio_kpis


def project_flags(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).project_flags


def late_vendor_flags(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).late_vendor_flags


def rank_flagged(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).rank_flagged


def supplier_watch(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).supplier_watch


def watch_items(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).watch_items


def role_directory(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).role_directory


def scope_for_role(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).scope_for_role


def scoped_kpis(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).scoped_kpis


def weekly_workers_approx(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).weekly_workers_approx


# ---------------------------------------------------------------- jobs that write layers
def _store(spark: SparkSession, path: str) -> LayerStore:
    """The lasting store of the exports at `path`: each run replaces its tables and adds to its logs."""
    return LayerStore(spark, name=source_name(path))


def staging_run(spark: SparkSession, path: str) -> DataFrame:
    build = _store(spark, path).build("staging")
    audit = pipeline.staging_run(warehouse(spark, path), build)
    build.publish()
    return audit


def warehouse_build(spark: SparkSession, path: str) -> DataFrame:
    """Rebuilds staged tables, star schema and metrics; readers of the set "warehouse" get all of them at once."""
    w, build = warehouse(spark, path), _store(spark, path).build("warehouse")
    pipeline.staging_run(w, build)
    built = pipeline.warehouse_build(w, build)
    pipeline.write_metrics(w, build)
    build.publish()
    return built


def quality_gate(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.quality_gate(warehouse(spark, path), _store(spark, path))


def latest_check_run(spark: SparkSession, path: str) -> DataFrame:
    """Counts by status of the newest finished run; if the exports have not been checked yet, they are."""
    store = _store(spark, path)
    pipeline.verdict(warehouse(spark, path), store)
    return quality.latest_check_run(pipeline.check_log(store))


def dashboard_feed_export(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.dashboard_feed_export(warehouse(spark, path), _store(spark, path))


def weekly_flagged_jobs(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.weekly_flagged_jobs(warehouse(spark, path), _store(spark, path))


# ---------------------------------------------------------------- streams
def _exports(path: str, *tables: str) -> list[str]:
    return [os.path.join(path, f"{table}.parquet") for table in tables]


def cost_stream_staging(spark: SparkSession, path: str) -> DataFrame:
    """Stages the job-cost export as a stream to completion and returns the staged postings."""
    w, [source] = warehouse(spark, path), _exports(path, "actual_costs")
    place = StreamPlace(spark, _store(spark, path), "costs", source, _exports(path, "projects", "cost_codes"))
    out = os.path.join(place.folder, "out")
    start_cost_stream(spark, source, w.stg_projects, w.stg_cost_codes, w.vendor_map, out,
                      os.path.join(place.folder, "checkpoint"), w.p).awaitTermination()
    place.remember()
    return staged_costs(spark, out, w.vendor_map)


def timecard_stream_weekly_hours(spark: SparkSession, path: str) -> DataFrame:
    """Maintains weekly hours from the timecard export read as a stream; returns the weekly table."""
    w, [source] = warehouse(spark, path), _exports(path, "timecards")
    place = StreamPlace(spark, _store(spark, path), "timecards", source, _exports(path, "employees", "projects"))
    out = os.path.join(place.folder, "out")
    start_timecard_stream(spark, source, w.stg_employees, w.stg_projects, out,
                          os.path.join(place.folder, "checkpoint"), w.p).awaitTermination()
    place.remember()
    return weekly_hours(spark, out)


# ---------------------------------------------------------------- CRM and field operations (need those exports)
def fact_opportunity(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).fact_opportunity


def opportunities_by_stage(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).opportunities_by_stage


def opportunities_by_bu(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).opportunities_by_bu


def backlog_awarded_unstarted(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).backlog_awarded_unstarted


def stage_opportunities(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).optional_classified("opportunities").staged


def stage_bids(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).optional_classified("bids").staged


def stage_rfis(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).optional_classified("rfis").staged


def rfi_by_project(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).rfi_by_project


def rfi_open_detail(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).rfi_open_detail


def submittal_by_project(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).submittal_by_project


def schedule_by_project(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).schedule_by_project


def milestone_detail(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).milestone_detail


def equipment_by_unit(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).equipment_by_unit


def equipment_by_project(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).equipment_by_project


def equipment_usage_detail(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).equipment_usage_detail


def inventory_status(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).inventory_status


def subcontract_position(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).subcontract_position


def commitment_vs_budget(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).commitment_vs_budget


def retainage_payable(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).retainage_payable


def ap_subcontract_open_items(spark: SparkSession, path: str) -> DataFrame:
    return warehouse(spark, path).ap_subcontract_open_items
