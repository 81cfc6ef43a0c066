"""Damaged layers fail their check, tables are replaced, logs grow, and roles see their own rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from jobledger import Warehouse
from jobledger.params import Params
from jobledger.plans import access, pipeline, quality, summary
from jobledger.sources.layers import LayerStore


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return Warehouse.from_path(spark, os.path.join(data_dir, "sf0.001"))


def _violations(results) -> dict:
    return {r.check_id: r.violations for r in results.collect()}


def test_lost_rows_fail_the_staging_reconciliation(warehouse):
    w, costs, rejects = warehouse, warehouse.staged("actual_costs"), warehouse.quarantine
    sound = _violations(quality.check_staging_reconciliation(w))
    assert set(sound.values()) == {0}
    lost = costs.where(F.col("amount") != 0).agg(F.min("cost_id")).first()[0]
    w.override("stg_actual_costs", costs.where(F.col("cost_id") != lost))
    w.override("quarantine", rejects.where("source_table <> 'timecards'"))
    try:
        damaged = _violations(quality.check_staging_reconciliation(w))
    finally:
        w.override("stg_actual_costs", costs)
        w.override("quarantine", rejects)
    assert damaged["STG-060"] == 1 and damaged["STG-064"] == 1 and damaged["STG-061"] == 0
    assert damaged["STG-062"] == rejects.where("source_table = 'timecards'").count() > 0


def test_repeated_and_missing_purchase_lines_fail(warehouse):
    w, lines = warehouse, warehouse.fact_purchase_order
    before = _violations(quality.check_procurement(w))
    used = w.fact_receipt.join(lines, "po_line_id", "left_semi").groupBy("po_line_id").count().orderBy("po_line_id").first()
    one = F.col("po_line_id") == used.po_line_id
    try:
        w.override("fact_purchase_order", lines.unionByName(lines.where(one)))
        assert _violations(quality.check_procurement(w))["MRT-050"] == before["MRT-050"] + 1
        w.override("fact_purchase_order", lines.where(~one))
        assert _violations(quality.check_procurement(w))["MRT-051"] == before["MRT-051"] + used["count"]
    finally:
        w.override("fact_purchase_order", lines)


def test_summary_joins_figures_that_are_complete(warehouse):
    joined = summary.project_summary(warehouse)
    assert "Aggregate" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == warehouse.dim_project.count()


def test_tables_are_replaced_and_logs_grow(spark, tmp_path):
    def store():
        return LayerStore(spark, str(tmp_path), name="books")

    first = store().write(spark.range(3), "mart", "t")
    # A table may be replaced by rows that were read from it.
    store().write(store().read("mart", "t").where("id > 0"), "mart", "t")
    assert store().read("mart", "t").count() == 2 and first.count() == 3
    store().append(spark.range(2), "ops", "log")
    assert store().append(spark.range(2), "ops", "log").count() == 4


def test_newest_run_counts(spark):
    rows = [("a", 1, "PASS"), ("a", 1, "PASS"), ("b", 2, "FAIL"), ("b", 2, "PASS")]
    log = spark.createDataFrame(rows, "run_id string, at int, status string").withColumn("run_at", F.timestamp_seconds("at"))
    assert {r.status: r.checks for r in quality.latest_check_run(log).collect()} == {"FAIL": 1, "PASS": 1}


def test_rows_that_break_rules_are_listed(warehouse):
    w, lines = warehouse, warehouse.staged("purchase_orders")
    one = lines.where("order_date IS NOT NULL").orderBy("po_line_id").first()
    early = F.when(F.col("po_line_id") == one.po_line_id, F.date_sub("order_date", 3)).otherwise(F.col("promised_date"))
    counted = lambda: _violations(quality.with_status([quality.check_date_order(w).drop("status")]))
    before = counted()["STG-072"] - int(bool(one.promised_date and one.promised_date < one.order_date))
    w.override("stg_purchase_orders", lines.withColumn("promised_date", early))
    try:
        assert counted()["STG-072"] == before + 1
        broken = [json.loads(r.row) for r in quality.rule_breakers(w).where("check_id = 'STG-072'").collect()]
    finally:
        w.override("stg_purchase_orders", lines)
    assert one.po_line_id in {r.get("po_line_id") for r in broken} and len(broken) == before + 1
    listed = {r.check_id: r["count"] for r in quality.rule_breakers(w).groupBy("check_id").count().collect()}
    groups = [quality.check_references, quality.check_required, quality.check_range, quality.check_domain,
              quality.check_consistency, quality.check_date_order]
    assert listed == {k: v for group in groups for k, v in _violations(group(w)).items() if v}


def test_gaps_explain_every_difference_between_staging_and_facts(spark, data_dir):
    w = Warehouse.from_path(spark, os.path.join(data_dir, "sf0.01"))
    gaps = w.lookup_gaps
    dropped = {r.fact_table: (r.n, r.m) for r in gaps.where("dropped").groupBy("fact_table").agg(
        F.count("*").alias("n"), F.sum("measure").alias("m")).collect()}
    lost = {r.fact_table: r.difference for r in quality.reconcile_rows(w).collect() if r.difference}
    assert lost and {t: n for t, (n, _) in dropped.items() if t != "fact_hours"} == lost
    hours = quality.reconcile_amounts(w).where("measure = 'hours_staged_fact'").first().difference
    assert dropped["fact_hours"][1] == hours > 0
    strays = {r.fact_table: r["count"] for r in gaps.where("NOT dropped").groupBy("fact_table").count().collect()}
    found = _violations(quality.check_procurement(w))
    assert strays == {"fact_receipt": found["MRT-051"], "fact_ap_invoice": found["MRT-052"]}


def test_readers_never_mix_builds(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path), name="books")
    with pytest.raises(LookupError):
        store.published("warehouse")

    def joined(tables):
        return sorted(r.id for r in tables.read("mart", "fact").join(tables.read("mart", "dim"), "key").collect())

    first = store.build("warehouse")
    first.write(spark.createDataFrame([(1, "a"), (2, "b")], "key int, id string"), "mart", "dim")
    first.write(spark.createDataFrame([(1,), (2,)], "key int"), "mart", "fact")
    first.publish()
    second = store.build("warehouse")
    second.write(spark.createDataFrame([(1, "new a"), (7, "b")], "key int, id string"), "mart", "dim")
    # Between two tables of the second build a reader still gets both of the first.
    reader = store.published("warehouse")
    assert joined(reader) == ["a", "b"]
    second.write(spark.createDataFrame([(1,), (7,)], "key int"), "mart", "fact")
    assert joined(store.published("warehouse")) == ["a", "b"]
    second.publish()
    assert joined(store.published("warehouse")) == ["b", "new a"] and joined(reader) == ["a", "b"]
    assert store.published("warehouse").tables("mart") == ["dim", "fact"]


def test_publishing_needs_a_finished_run_that_passed(spark, data_dir, tmp_path, monkeypatch):
    w = Warehouse.from_path(spark, os.path.join(data_dir, "sf0.001"))
    store = LayerStore(spark, str(tmp_path), name="books")
    monkeypatch.setattr(pipeline, "FEEDS", {"aging_summary": ["ledger", "aging_bucket"]})

    def passing(w):
        return quality.check_vendor_map(w)

    def failing(w):
        return quality.with_status([quality.scalar_checks(spark.range(1), [("BAD-1", "critical", F.lit(2))])])

    def stopping(w):
        raise RuntimeError("lost the cluster")

    monkeypatch.setattr(quality, "CHECK_GROUPS", [passing])
    assert {r.published for r in pipeline.dashboard_feed_export(w, store).collect()} == {True}
    good = store.published("feeds").folder
    rows = store.published("feeds").read("feeds", "aging_summary")
    assert rows.count() == w.aging_summary.count() and rows.columns == w.aging_summary.columns
    assert all(name.endswith(".json.gz") for name in map(os.path.basename, rows.inputFiles()))
    first = pipeline.last_verdict(store, w.exports)
    # A run that stops halfway leaves nothing behind, so the one before it still counts.
    monkeypatch.setattr(quality, "CHECK_GROUPS", [failing, stopping])
    with pytest.raises(RuntimeError):
        pipeline.quality_gate(w, store)
    assert pipeline.last_verdict(store, w.exports) == first and first.passed
    assert pipeline.check_log(store).select("run_id").distinct().count() == 1
    # A failed run stops both publishing jobs; readers keep the last good feeds.
    monkeypatch.setattr(quality, "CHECK_GROUPS", [passing, failing])
    assert {r.publishable for r in pipeline.quality_gate(w, store).collect()} == {False}
    assert pipeline.last_verdict(store, w.exports).failed == ("BAD-1",)
    assert {r.published for r in pipeline.dashboard_feed_export(w, store).collect()} == {False}
    assert {r.published for r in pipeline.weekly_flagged_jobs(w, store).collect()} <= {False}
    assert store.published("feeds").folder == good
    with pytest.raises(LookupError):
        store.published("alerts")
    assert pipeline.last_verdict(store, "other exports") is None


def test_accepted_failures_do_not_stop_publishing(spark, data_dir, tmp_path, monkeypatch):
    w = Warehouse.from_path(spark, os.path.join(data_dir, "sf0.001"), Params(accepted_checks=("BAD-1",)))
    bad = lambda w: quality.with_status([quality.scalar_checks(spark.range(1), [("BAD-1", "critical", F.lit(2))])])
    monkeypatch.setattr(quality, "CHECK_GROUPS", [bad])
    results = pipeline.quality_gate(w, LayerStore(spark, str(tmp_path)))
    assert [(r.status, r.publishable) for r in results.collect()] == [("FAIL", True)]
    assert quality.enforce(results, w.p.accepted_checks) is results
    with pytest.raises(quality.GateFailed):
        quality.enforce(results)


def test_every_feed_has_a_rule():
    assert set(access.RULES) == set(pipeline.FEEDS)


def test_people_see_their_own_rows(spark):
    # People, projects and orders made up for the test.
    summary = spark.createDataFrame([("P1", "Building", "Ann", 0.5), ("P2", "Building", "Bo", 1.5), ("P3", "Heavy Civil", "Ann", 2.5)],
                                    "project_id string, business_unit string, project_manager string, trir_all double")
    lines = spark.createDataFrame([("P1", "Ace"), ("P1", "Ace"), ("P3", "Ace"), ("P2", "Bolt")], "project_id string, vendor_name string")
    units = summary.groupBy("business_unit").agg(F.max("trir_all").alias("trir_all"))
    feeds = {"project_summary": summary, "vendor_scorecard": lines.select("vendor_name").distinct(), "safety_by_bu": units,
             "safety_detail": summary.select("project_id"), "aging_summary": spark.range(1), "role_directory": spark.range(1)}
    scoped = access.scope_for_role(feeds, summary, lines).persist()

    def seen(*login):
        out = {}
        for r in access.visible(scoped, access.Role(*login)).collect():
            row = json.loads(r.row)
            out.setdefault(r.feed, []).append(row.get("project_id") or row.get("vendor_name") or row.get("business_unit") or row["id"])
        return {feed: sorted(rows) for feed, rows in out.items()}

    shared = {"role_directory": [0]}
    company = shared | {"project_summary": ["P1", "P2", "P3"], "vendor_scorecard": ["Ace", "Bolt"], "aging_summary": [0]}
    assert seen("Executive") == company | {"safety_by_bu": ["Building", "Heavy Civil"], "safety_detail": ["P1", "P2", "P3"]}
    assert seen("Finance") == company
    assert seen("Business Unit Lead", "Building") == shared | {"project_summary": ["P1", "P2"], "vendor_scorecard": ["Ace", "Bolt"],
                                                               "safety_by_bu": ["Building"], "safety_detail": ["P1", "P2"]}
    assert seen("Project Manager", "Building", "Ann") == shared | {"project_summary": ["P1"], "vendor_scorecard": ["Ace"], "safety_detail": ["P1"]}
    assert seen("Project Manager", "Heavy Civil", "Bo") == shared
    finance = access.visible(scoped, access.Role("Finance")).where("feed = 'project_summary'").collect()
    assert all("trir_all" not in json.loads(r.row) for r in finance)
    # The number of people does not matter: the summary has two versions of each row, other feeds one.
    assert scoped.count() == 2 * 3 + 2 + 2 + 3 + 1 + 1


def test_finance_kpis_have_no_safety_figures(warehouse):
    kpis = {r.role: r.asDict() for r in warehouse.scoped_kpis.where("role IN ('Executive', 'Finance')").collect()}
    hidden = {k for k, v in kpis["Finance"].items() if v != kpis["Executive"][k]} - {"role"}
    assert hidden and hidden <= set(access.SAFETY_COLUMNS)
    assert all(kpis["Finance"][k] is None for k in access.SAFETY_COLUMNS if k in kpis["Finance"])
