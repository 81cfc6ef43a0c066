"""Generic operators on small made-up rows: skew-safe de-duplication, dense keys and ranks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobledger.operators.dedupe import keep_first
from jobledger.operators.keys import dense_keys, rank_desc
from jobledger.operators.lookup import flag_exists, flag_exists_in_large
from jobledger.operators.quarantine import RAW
from jobledger.plans.staging import stage_timecards, vendor_canonical_map
from jobledger.sources.raw import RAW_COLUMNS


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "k string, id string, v int")
    return df.withColumn(RAW, F.struct("k", "id", "v"))


def test_keep_first_hot_key_and_copies(spark):
    # One key holds most rows (as a null invoice number would); exact copies repeat.
    rows = [(None, f"B{i:05d}", i % 7) for i in range(3000)]
    rows += [("K1", "B2", 1), ("K1", "B1", 5), ("K1", "B1", 5), ("K2", "B9", 3), ("K2", "B9", 3)]
    kept, dups = keep_first(_frame(spark, rows), ["k"], ["id"])
    got = {r.k: (r.id, r.v) for r in kept.collect()}
    assert got == {None: ("B00000", 0), "K1": ("B1", 5), "K2": ("B9", 3)}
    assert kept.count() + dups.count() == len(rows)
    assert dups.where(F.col("k") == "K2").count() == 1


def test_keep_first_order_ties_use_other_columns(spark):
    rows = [("K", "B1", 9), ("K", "B1", 2)]
    kept, dups = keep_first(_frame(spark, rows), ["k"], ["id"])
    assert [r.v for r in kept.collect()] == [2]
    assert [r.v for r in dups.collect()] == [9]


def test_dense_keys_follow_the_order(spark):
    df = spark.createDataFrame([(f"P{i % 97:03d}", i) for i in range(500)], "pid string, n int").repartition(5)
    expect = {(r.pid, r.n): i + 1 for i, r in enumerate(sorted(df.collect()))}
    assert {(r.pid, r.n): r.key for r in dense_keys(df, ["pid", "n"], "key").collect()} == expect
    assert dense_keys(df.limit(0), ["pid", "n"], "key").count() == 0


def test_rank_desc_matches_window(spark):
    vals = [(f"P{i}", float(v) if v is not None else None)
            for i, v in enumerate([5, 3, 5, None, 1, 3, 9, None, 0])]
    df = spark.createDataFrame(vals, "pid string, fade double")
    expect = {r.pid: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("fade").desc_nulls_last())))
              .collect()}
    got = {r.pid: r.fade_rank for r in rank_desc(df, "fade", "fade_rank").collect()}
    assert got == expect


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_does_not_shuffle_rows_of_single_keys(spark):
    rows = [(f"K{i}", f"B{i}", i) for i in range(200)] + [("K7", "A", 0)]
    kept, dups = keep_first(_frame(spark, rows), ["k"], ["id"])
    assert "SortMergeJoin" not in _plan(kept)
    assert (kept.count(), [r.id for r in dups.collect()]) == (200, ["B7"])


def test_large_parents_are_looked_up_by_keys_alone(spark):
    child = spark.createDataFrame([("L1", 1), ("L1", 2), ("L2", 3), ("gone", 4), ("gone", 5), (None, 6)], "line string, id int")
    parent = spark.createDataFrame([("L1",), ("L1",), ("L2",), (None,), ("L3",)], "line string")
    found = flag_exists_in_large(child, "line", parent, "line", "known")
    assert "SortMergeJoin" not in _plan(found) and found.columns == ["line", "id", "known"]
    assert {r.id: r.known for r in found.collect()} == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
    assert set(found.collect()) == set(flag_exists(child, "line", parent, "line", "known").collect())


def test_timecards_are_not_shuffled_to_find_their_employees(spark, tmp_path):
    def table(name, df):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    # Made-up cards; the employees are too many to send to every task.
    cards = [(f"T{i}", worker, "P1", "2024-01-06", "40", "0", None) for i, worker in enumerate(["E7", " E8", "E99999", None, ""])]
    raw = table("timecards", spark.createDataFrame(cards, ", ".join(f"{c} string" for c in RAW_COLUMNS["timecards"])))
    employees = table("employees", spark.range(20000).select(F.format_string("E%d", "id").alias("employee_id")))
    projects = table("projects", spark.createDataFrame([("P1",)], "project_id string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        found = stage_timecards(raw, employees, projects)
        assert "SortMergeJoin" not in _plan(found.frame)
        assert {r.timecard_id: r.reject_reason for r in found.frame.collect()} == {
            "T0": None, "T1": None, "T2": "orphan_employee_fk", "T3": "orphan_employee_fk", "T4": "orphan_employee_fk"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_vendor_keys_are_made_from_spellings_not_postings(spark, tmp_path):
    spark.createDataFrame([("Acme Inc",), ("ACME",), ("ACME",), (" ",), (None,)], "vendor_name string").write.parquet(str(tmp_path / "costs"))
    names = vendor_canonical_map([spark.read.parquet(str(tmp_path / "costs"))])
    assert str(tmp_path) not in _plan(names)
    assert {tuple(r) for r in names.collect()} == {("Acme Inc", "acme", 1, "ACME"), ("ACME", "acme", 2, "ACME")}
