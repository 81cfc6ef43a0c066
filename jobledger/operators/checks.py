"""Data-quality check results.

A check is (check_id, severity, violations). Checks over one table are fused
into a single aggregate, so the table is scanned once however many checks read
it; the aggregate's one row is then unpivoted into one row per check. Checks
that span several tables add up their parts by check_id.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = "check_id string, severity string, violations bigint"
CRITICAL, WARN, INFO = "critical", "warn", "info"


def count_checks(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row per (check_id, severity) with the number of rows where the predicate is true.

    A null predicate never counts.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    row = df.agg(*aggs)
    return scalar_checks(row, [(cid, sev, F.col(f"c{i}")) for i, (cid, sev, _) in enumerate(checks)])


def failing_rows(df: DataFrame, checks: Sequence[tuple[str, str, Column]], hidden: Collection[str] = ()) -> DataFrame:
    """check_id, severity and the row as JSON for each check and row where the predicate is true.

    Columns that are `hidden` or only help the check (named with two underscores) are left out.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c not in hidden and not c.startswith("__")])
    broken = [F.when(cond, F.struct(F.lit(cid).alias("check_id"), F.lit(sev).alias("severity"))) for cid, sev, cond in checks]
    return (df.select(row.alias("row"), F.explode(F.array_compact(F.array(*broken))).alias("c"))
            .select("c.*", F.to_json("row", {"ignoreNullFields": "false"}).alias("row")))


def scalar_checks(one_row: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Unpivots columns of a one-row frame into check rows."""
    structs = [F.struct(F.lit(cid).alias("check_id"), F.lit(sev).alias("severity"),
                        expr.cast("bigint").alias("violations")) for cid, sev, expr in checks]
    return one_row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_status(parts: Sequence[DataFrame]) -> DataFrame:
    """Adds up parts per check and assigns PASS, FAIL (critical), WARN (warn) or INFO (info)."""
    df = union_all(parts).groupBy("check_id", "severity").agg(F.sum("violations").cast("bigint").alias("violations"))
    status = (F.when(F.col("violations") == 0, "PASS").when(F.col("severity") == CRITICAL, "FAIL")
              .when(F.col("severity") == WARN, "WARN").otherwise("INFO"))
    return df.withColumn("status", status)


def literal_checks(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), CHECK_SCHEMA)
