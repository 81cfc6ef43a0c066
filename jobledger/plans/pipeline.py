"""Batch jobs that write layers: staging, the star schema, the quality gate,
dashboard feeds and the weekly alert tables.

Jobs write into a build of a set of tables (see sources.layers) and return a small DataFrame describing what
they wrote. Row counts are computed from the written tables, so they describe what readers will see. Feeds
and alerts are published only if the newest finished gate run over the same exports passed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.operators.checks import union_all
from jobledger.operators.together import together
from jobledger.plans import quality
from jobledger.plans.alerts import all_flags, rank_flagged
from jobledger.plans.warehouse import PASS_THROUGH, REJECTING, Warehouse
from jobledger.sources.layers import Build, LayerStore
from jobledger.sources.raw import RAW_COLUMNS

STAGED_TABLES = [*PASS_THROUGH, *REJECTING]


class RunFailed(RuntimeError):
    """A pipeline invariant did not hold, so the run must not publish."""


def _row_count(df: DataFrame, name: str, count: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(name).alias("table_name"), count)


def load_raw_layer(w: Warehouse, build: Build) -> DataFrame:
    """Writes every export as text into the raw layer and returns the load audit.

    Fails when an export is empty.
    """
    written = together([lambda name=name: build.write(w.raw[name], "raw", name) for name in RAW_COLUMNS])
    audit = union_all([_row_count(df, name) for df, name in zip(written, RAW_COLUMNS)]).select(
        "table_name", "row_count", F.lit(w.p.run_at).cast("timestamp").alias("loaded_at"))
    audit = build.write(audit, "ops", "load_audit")
    empty = [r.table_name for r in audit.where(F.col("row_count") == 0).collect()]
    if empty:
        raise RunFailed("empty exports: " + ", ".join(empty))
    return audit


def staging_run(w: Warehouse, build: Build) -> DataFrame:
    """Writes the vendor map, every staged table and one quarantine table; returns the staging audit.

    Fails when raw rows differ from staged plus rejected rows for any export.
    """
    build.write(w.vendor_map, "staging", "vendor_map")
    staged = dict(zip(STAGED_TABLES, together(
        [lambda t=t: build.write(w.staged(t), "staging", t) for t in STAGED_TABLES])))
    rejects = build.write(w.quarantine, "staging", "rejects")
    rej_counts = rejects.groupBy("source_table").agg(F.count(F.lit(1)).alias("rejected_rows"))
    parts = []
    for t in REJECTING:
        raw_n = w.raw[t].agg(F.count(F.lit(1)).alias("raw_rows"))
        stg_n = staged[t].agg(F.count(F.lit(1)).alias("staged_rows"))
        parts.append(raw_n.crossJoin(stg_n).select(F.lit(t).alias("source_table"), "raw_rows", "staged_rows"))
    audit = (union_all(parts).join(rej_counts, "source_table", "left")
             .select("source_table", "raw_rows", "staged_rows",
                     F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")))
    audit = build.write(audit, "ops", "staging_audit")
    broken = audit.where(F.col("raw_rows") != F.col("staged_rows") + F.col("rejected_rows")).collect()
    if broken:
        raise RunFailed("rows lost in staging: " + ", ".join(r.source_table for r in broken))
    for t, df in staged.items():
        w.override(f"stg_{t}", df)
    return audit


# Tables of one step need only those of the steps before it, so they are written at the same time.
MART_STEPS = [["dim_date", "dim_employee", "dim_cost_code", "dim_vendor"], ["dim_project"],
              ["fact_cost", "fact_budget", "fact_billing", "fact_change_order", "fact_safety", "fact_hours",
               "fact_purchase_order", "fact_receipt", "fact_ap_invoice"]]
METRIC_STEPS = [["project_cost_progress", "safety_by_project", "po_line_status", "ap_open_items", "ar_open_items",
                 "retainage_receivable", "change_order_detail", "project_cost_by_code", "safety_by_cause",
                 "safety_detail"],
                ["project_margin", "project_cost_curve", "safety_by_bu", "vendor_scorecard", "long_lead_watch",
                 "three_way_match_exceptions", "project_procurement", "aging_summary"],
                ["project_wip", "change_order_exposure", "project_schedule_variance"],
                ["backlog_active_jobs", "project_billing_curve"], ["project_summary"], ["portfolio_kpis"]]


def _write_steps(w: Warehouse, build: Build, layer: str, steps: list[list[str]]) -> DataFrame:
    """Writes the named tables of the warehouse, which then reads the written ones; returns their row counts."""
    counts = []
    w.defer_materialize = True
    try:
        for step in steps:
            written = together([lambda name=name: build.write(getattr(w, name), layer, name) for name in step])
            for name, df in zip(step, written):
                w.override(name, df)
                counts.append(_row_count(df, name))
    finally:
        w.defer_materialize = False
    return union_all(counts)


def warehouse_build(w: Warehouse, build: Build) -> DataFrame:
    """Writes every dimension and fact from the staged tables; returns (table_name, row_count)."""
    counts = _write_steps(w, build, "mart", MART_STEPS)
    forbidden = [(t, c) for t in Warehouse.MART_TABLES for c in getattr(w, t).columns
                 if c.lower() in quality.CONFIDENTIAL_COLUMNS]
    if forbidden:
        raise RunFailed(f"confidential columns in the mart: {forbidden}")
    return counts


def write_metrics(w: Warehouse, build: Build) -> DataFrame:
    """Writes the metric tables after the facts, each reading the written layers before it."""
    return _write_steps(w, build, "metrics", METRIC_STEPS)


# ---------------------------------------------------------------- the gate and its log

LOG_SCHEMA = "run_id string, run_at timestamp, check_id string, severity string, violations bigint, status string"
RUN_SCHEMA = ("run_id string, run_at timestamp, finished_at timestamp, exports string, checks int, "
              "failed array<string>, passed boolean")


def quality_gate(w: Warehouse, store: LayerStore, run_id: str | None = None) -> DataFrame:
    """Runs every check, appends this run's rows to the check log and returns them.

    The log gets all rows of a run in one file, and after it the run is recorded as finished with its verdict,
    so a run that stops halfway is never taken for a result. `publishable` is false on every row when a
    critical check failed that `Params.accepted_checks` does not name.
    """
    rid, run_at = run_id or uuid.uuid4().hex[:12], dt.datetime.now(dt.timezone.utc)
    # Each group gives at most a few dozen rows, one for each check.
    found = [(rid, run_at, *row) for rows in together(
        [lambda group=group: group(w).select("check_id", "severity", "violations", "status").collect()
         for group in quality.CHECK_GROUPS]) for row in rows]
    results = w.spark.createDataFrame(found, LOG_SCHEMA)
    store.append(results.coalesce(1), "ops", "check_log")
    failed = sorted({check for _, _, check, _, _, status in found if status == "FAIL"})
    passed = set(failed) <= set(w.p.accepted_checks)
    record = (rid, run_at, dt.datetime.now(dt.timezone.utc), w.exports, len(found), failed, passed)
    store.append(w.spark.createDataFrame([record], RUN_SCHEMA).coalesce(1), "ops", "check_runs")
    return results.withColumn("publishable", F.lit(passed))


@dataclass(frozen=True)
class Verdict:
    """What a finished gate run said."""

    run_id: str
    passed: bool
    failed: tuple[str, ...]


def last_verdict(store: LayerStore, exports: str) -> Verdict | None:
    """The newest finished run over the exports in this state; None if there is none."""
    try:
        runs = store.log("ops", "check_runs")
    except LookupError:
        return None
    newest = runs.where(F.col("exports") == exports).agg(
        F.max_by(F.struct("run_id", "passed", "failed"), F.struct("run_at", "run_id")).alias("r")).first().r
    return Verdict(newest.run_id, newest.passed, tuple(newest.failed)) if newest else None


def verdict(w: Warehouse, store: LayerStore) -> Verdict:
    """The newest finished run over the warehouse's exports, after a first run if there is none."""
    found = last_verdict(store, w.exports)
    if found is None:
        quality_gate(w, store)
        found = last_verdict(store, w.exports)
    return found


def check_log(store: LayerStore) -> DataFrame:
    """The rows of all finished runs."""
    return store.log("ops", "check_log").join(store.log("ops", "check_runs").select("run_id"), "run_id", "left_semi")


def write_quarantine(w: Warehouse, store: LayerStore) -> DataFrame:
    """Writes the quarantine table of all rejected rows and returns it."""
    return store.write(w.quarantine, "staging", "rejects")


def reject_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows by export and reason."""
    return quarantine.groupBy("source_table", "reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


# ---------------------------------------------------------------- dashboard feeds

FEEDS = {
    "project_summary": ["project_id"], "portfolio_kpis": [], "project_cost_curve": ["project_id", "month_end"],
    "project_billing_curve": ["project_id", "month_end"], "change_order_detail": ["project_id", "change_order_id"],
    "project_cost_by_code": ["project_id", "cost_code"], "safety_by_project": ["project_id"],
    "safety_by_bu": ["business_unit"], "safety_by_cause": ["business_unit", "project_id", "cause_category",
                                                          "incident_type"],
    "safety_detail": ["project_id", "incident_id"], "po_line_status": ["project_id", "po_line_id"],
    "vendor_scorecard": ["vendor_name"], "long_lead_watch": ["project_id", "po_line_id"],
    "three_way_match_exceptions": ["exception_type", "po_line_id"], "ap_open_items": ["project_id", "reference_id"],
    "ar_open_items": ["project_id", "billing_id"], "aging_summary": ["ledger", "aging_bucket"],
    "retainage_receivable": ["project_id"], "backlog_active_jobs": ["reference_id"], "role_directory": ["role", "business_unit", "full_name"],
    "rank_flagged": ["alert_rank"], "watch_items": ["item_type", "subject"],
}


def feed_columns(df: DataFrame) -> list:
    """Export formatting: decimals to 4 places, doubles to 6 with NaN as null; dates stay ISO dates."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name.lower() in quality.CONFIDENTIAL_COLUMNS:
            continue
        if isinstance(f.dataType, T.DecimalType):
            c = F.round(c, 4)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), F.round(c, 6))
        out.append(c.alias(f.name))
    return out


def dashboard_feed_export(w: Warehouse, store: LayerStore) -> DataFrame:
    """Writes all feeds as JSON lines, compressed by gzip; returns feed, rows, path and whether the set was published.

    Besides the metric tables there are feeds of the run itself: check results, staged against
    raw rows, and the reasons of rejected rows. Readers of the set "feeds" see one complete set: this one if
    the gate passed, else the last one that did.
    """
    run, build = verdict(w, store), store.build("feeds")
    results = check_log(store).where(F.col("run_id") == run.run_id)
    run_feeds = {"check_results": (results, ["check_id"]),
                 "staging_audit": (quality.staging_counts(w), ["source_table"]),
                 "reject_summary": (reject_summary(w.quarantine), ["source_table", "reject_reason"])}
    feeds = {name: (getattr(w, name), keys) for name, keys in FEEDS.items()} | run_feeds

    def write(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        formatted = df.select(*feed_columns(df))
        return build.write(formatted.orderBy(*keys) if keys else formatted, "feeds", name, "json",
                           ignoreNullFields="false", compression="gzip")

    written = together([lambda name=name, df=df, keys=keys: write(name, df, keys) for name, (df, keys) in feeds.items()])
    if run.passed:
        build.publish()
    return union_all([_row_count(df, name, "rows").select(
        F.col("table_name").alias("feed"), "rows", F.lit(os.path.join(build.folder, "feeds", name)).alias("path"),
        F.lit(run.passed).alias("published")) for df, name in zip(written, feeds)])


def weekly_flagged_jobs(w: Warehouse, store: LayerStore) -> DataFrame:
    """Writes the weekly alert tables; returns the ranked flags, one row per project and flag.

    `published` says whether the gate passed and readers of the set "alerts" now see these tables.
    """
    run, build = verdict(w, store), store.build("alerts")
    flags = build.write(all_flags(w.project_flags, w.late_vendor_flags), "alerts", "flags")
    ranked = build.write(rank_flagged(flags, w.project_summary), "alerts", "ranked_jobs")
    w.override("rank_flagged", ranked)
    together([lambda: build.write(w.watch_items, "alerts", "watch_items"),
              lambda: build.write(w.portfolio_kpis, "alerts", "portfolio_kpis")])
    if run.passed:
        build.publish()
    return ranked.join(flags, "project_id").select(
        "alert_rank", "project_id", "project_name", "business_unit", "project_manager", "area", "severity",
        "message", F.lit(run.passed).alias("published"))
