"""Invariants of the pipeline: rows reconcile, grains hold, plans stay JVM-side."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobledger import Warehouse
from jobledger import queries as Q
from jobledger.plans import pipeline, quality
from jobledger.sources.layers import LayerStore


def test_staging_run_reconciles(spark, data_dir, tmp_path):
    w = Warehouse.from_path(spark, os.path.join(data_dir, "odd"))
    audit = pipeline.staging_run(w, LayerStore(spark, str(tmp_path)))
    for r in audit.collect():
        assert r.raw_rows == r.staged_rows + r.rejected_rows, r


def test_one_row_per_project(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    summary = Q.project_summary(spark, folder)
    assert summary.count() == summary.select("project_id").distinct().count() == \
        Q.dim_project(spark, folder).count()


def test_reconciliations_pass_on_clean_layers(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r.measure: r.status for r in Q.reconcile_amounts(spark, folder).collect()}
    for m in ["cost_raw_less_rejects", "cost_staged_fact", "billing_staged_fact", "budget_staged_fact"]:
        assert rows[m] == "PASS", m
    shares = quality.check_metric_logic(Q.warehouse(spark, folder))
    assert {r.check_id: r.status for r in shares.collect()}["MET-007"] == "PASS"


def test_quality_gate_log_and_latest_run(spark, data_dir, tmp_path):
    w = Warehouse.from_path(spark, os.path.join(data_dir, "sf0.001"))
    store = LayerStore(spark, str(tmp_path))
    first = pipeline.quality_gate(w, store, run_id="run-a").collect()
    second = pipeline.quality_gate(w, store, run_id="run-b").collect()
    assert len(first) == len(second) > 50
    latest = {r.status: r.checks for r in quality.latest_check_run(pipeline.check_log(store)).collect()}
    assert sum(latest.values()) == len(second)


def test_executive_scope_equals_portfolio(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    kpis = Q.portfolio_kpis(spark, folder).collect()[0].asDict()
    exec_row = Q.scoped_kpis(spark, folder).where(F.col("role") == "Executive").collect()[0].asDict()
    for k, v in kpis.items():
        assert exec_row[k] == v, k


def test_metric_plans_have_no_python_or_cartesian(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ["project_margin", "po_line_status", "safety_by_project", "project_summary", "weekly_workers_approx"]:
        plan = getattr(Q, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_raw_audit_fails_on_empty_export(spark, data_dir):
    import pytest
    from jobledger.sources.raw import raw_load_audit, read_raw_tables

    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    counts = {r.table_name: r.row_count for r in raw_load_audit(spark, raw, "2026-10-01 00:00:00").collect()}
    assert counts["timecards"] == raw["timecards"].count()
    raw["cost_codes"] = raw["cost_codes"].limit(0)
    with pytest.raises(Exception, match="empty export"):
        raw_load_audit(spark, raw, "2026-10-01 00:00:00").collect()
