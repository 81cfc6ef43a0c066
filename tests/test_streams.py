"""Streaming jobs end equal to their batch counterparts and survive a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jobledger import Warehouse, queries
from jobledger.sources.layers import LayerStore
from jobledger.streaming.costs import quarantined_costs, staged_costs, start_cost_stream
from jobledger.streaming.source import StreamPlace
from jobledger.streaming.timecards import start_timecard_stream, weekly_hours
from jobledger.functions.calendar import key_to_date


def _arrivals(spark, folder, table):
    """An export cut into arrival files by extraction month, oldest first."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    months = sorted(r.m for r in df.select(F.date_format("extracted_at", "yyyy-MM").alias("m")).distinct().collect())
    return [df.where(F.date_format("extracted_at", "yyyy-MM") == m).toPandas() for m in months]


def _land(parts, land, start):
    os.makedirs(land, exist_ok=True)
    for i, pdf in enumerate(parts, start):
        pdf.to_parquet(os.path.join(land, f"part-{i:04d}.parquet"), index=False, coerce_timestamps="us")


def _landing(spark, folder, table, tmp_path):
    land = os.path.join(str(tmp_path), f"landing-{table}")
    parts = _arrivals(spark, folder, table)
    _land(parts, land, 0)
    return land, len(parts)


def test_cost_stream_restart_equals_batch(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    w = Warehouse.from_path(spark, folder)
    parts = _arrivals(spark, folder, "actual_costs")
    land = os.path.join(str(tmp_path), "landing")
    out, ck = os.path.join(str(tmp_path), "out"), os.path.join(str(tmp_path), "ck")
    half = len(parts) // 2
    # The first run sees the early arrivals and stops; the later files arrive and a
    # second run resumes from the checkpoint.
    _land(parts[:half], land, 0)
    start_cost_stream(spark, land, w.stg_projects, w.stg_cost_codes, w.vendor_map, out, ck, w.p,
                      files_per_trigger=4).awaitTermination()
    _land(parts[half:], land, half)
    start_cost_stream(spark, land, w.stg_projects, w.stg_cost_codes, w.vendor_map, out, ck, w.p,
                      files_per_trigger=4).awaitTermination()
    got = sorted(tuple(r) for r in staged_costs(spark, out).collect())
    want = sorted(tuple(r) for r in w.staged("actual_costs").collect())
    assert got == want
    rejected = quarantined_costs(spark, out).select("source_key", "reject_reason").collect()
    batch_rejects = w.quarantine.where(F.col("source_table") == "actual_costs").select(
        "source_key", "reject_reason").collect()
    assert sorted(map(tuple, rejected)) == sorted(map(tuple, batch_rejects))


def test_timecard_stream_equals_fact_hours(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    w = Warehouse.from_path(spark, folder)
    land, _ = _landing(spark, folder, "timecards", tmp_path)
    out, ck = os.path.join(str(tmp_path), "tout"), os.path.join(str(tmp_path), "tck")
    start_timecard_stream(spark, land, w.stg_employees, w.stg_projects, out, ck, w.p,
                          files_per_trigger=3).awaitTermination()
    got = sorted(tuple(r) for r in weekly_hours(spark, out).collect())
    fact = w.fact_hours.join(w.dim_project.select("project_key", "project_id"), "project_key").select(
        "project_id", key_to_date("date_key").alias("week_ending"), "hours", "worker_count")
    assert got == sorted(tuple(r) for r in fact.collect())


def test_streams_follow_replaced_and_added_exports(spark, data_dir, tmp_path):
    """Files that a stream has read are replaced, then others are added; each time it equals its batch query."""
    folder = os.path.join(str(tmp_path), "exports")
    os.makedirs(folder)
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        shutil.copy(os.path.join(data_dir, "sf0.001", name), folder)

    def compare():
        w = queries.warehouse(spark, folder)
        costs = queries.cost_stream_staging(spark, folder)
        assert sorted(map(tuple, costs.collect()), key=repr) == sorted(map(tuple, w.staged("actual_costs").collect()), key=repr)
        hours = queries.timecard_stream_weekly_hours(spark, folder)
        fact = w.fact_hours.join(w.dim_project.select("project_key", "project_id"), "project_key").select(
            "project_id", key_to_date("date_key").alias("week_ending"), "hours", "worker_count")
        assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, fact.collect()))
        return costs.count()

    whole = compare()
    assert compare() == whole
    for table in ("actual_costs", "timecards"):
        file = os.path.join(folder, f"{table}.parquet")
        rows = pq.read_table(file)
        # A new file takes the place of the old one, as an export does.
        pq.write_table(rows.slice(0, len(rows) // 2), file + ".new")
        os.replace(file + ".new", file)
    assert 0 < compare() < whole


def test_a_stream_goes_on_while_its_export_gains_files(spark, tmp_path):
    source, lookup = str(tmp_path / "costs.parquet"), str(tmp_path / "projects.parquet")
    store = LayerStore(spark, str(tmp_path), name="books")
    place = lambda: StreamPlace(spark, store, "costs", source, [lookup]).folder
    spark.range(3).write.parquet(source)
    spark.range(3).write.parquet(lookup)
    first = place()
    spark.range(4).write.mode("append").parquet(source)
    assert place() == first
    spark.range(5).write.mode("overwrite").parquet(source)
    second = place()
    assert second != first and place() == second
    spark.range(5).write.mode("overwrite").parquet(lookup)
    assert place() not in (first, second)


def test_weekly_workers_approx_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    w = Warehouse.from_path(spark, folder)
    exact = w.fact_hours.join(w.dim_project.select("project_key", "project_id"), "project_key").select(
        "project_id", key_to_date("date_key").alias("week_ending"), F.col("hours").alias("exact_hours"),
        "worker_count")
    both = w.weekly_workers_approx.join(exact, ["project_id", "week_ending"], "full").collect()
    assert both
    for r in both:
        assert r.approx_workers is not None and r.worker_count is not None
        assert r.hours == r.exact_hours
        if r.worker_count < 20:
            assert r.approx_workers == r.worker_count
        else:
            assert abs(r.approx_workers - r.worker_count) <= 0.05 * r.worker_count
