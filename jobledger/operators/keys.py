"""Dense surrogate keys and ranks over a whole table, numbered in parallel.

The rows are range-partitioned on the order columns, numbered inside each
partition, and shifted by the row counts of the partitions before it, so no
task holds more than its range. Spark's shuffle settings decide the number of
partitions, and every size of table takes the same path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_keys(df: DataFrame, order: Sequence[str], key_name: str) -> DataFrame:
    """Adds `key_name` (bigint), 1..n following `order`, ties broken by the whole row."""
    tie = [c for c in df.columns if c not in order]
    sort_cols = [F.col(c).asc_nulls_last() for c in [*order, *tie]]
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range bounds come from a sample, so the numbered rows are written once and then only read.
    tagged = (ranged.withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()).checkpoint())
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    place = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (tagged.join(offsets, "__pid").withColumn(key_name, (F.col("__off") + place + 1).cast("bigint"))
            .drop("__pid", "__mid", "__off"))


def rank_desc(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """SQL RANK() by `value` descending, nulls last: 1 plus the rows with a larger value.

    Every row takes the first position of its value, so equal values share a rank.
    """
    ordered = dense_keys(df.withColumn("__neg", -F.col(value)), ["__neg"], "__pos")
    first = ordered.groupBy(F.col("__neg").alias("__value")).agg(F.min("__pos").cast("int").alias(rank_name))
    return ordered.join(first, F.col("__neg").eqNullSafe(F.col("__value"))).drop("__neg", "__pos", "__value")
