"""Reject classification and the quarantine split.

A row takes the first rule that is true; a rule whose predicate is null does
not fire. Rows carry their untouched raw columns as one struct while they are
classified; only rejected rows turn it into JSON (nulls included), so the
serialisation cost is paid for the few rows that need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reject_reason"
RAW = "__raw"

QUARANTINE_COLUMNS = ["source_table", "source_key", "reject_reason", "raw_row_json", "rejected_at"]


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first true rule, else null."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def raw_row(columns: Sequence[str]) -> Column:
    """The raw row as a struct of its untouched columns."""
    return F.struct(*[F.col(c) for c in columns])


def raw_row_json(c: Column) -> Column:
    """A raw-row struct as a JSON object, keeping null fields as JSON null."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def keep_raw_of_rejects(df: DataFrame) -> DataFrame:
    """Drops the raw struct of rows that were not rejected; staged rows never need it."""
    return df.withColumn(RAW, F.when(F.col(REASON).isNotNull(), F.col(RAW)))


def to_quarantine(rejected: DataFrame, source_table: str, key_col: str, rejected_at) -> DataFrame:
    """Quarantine rows: source table, trimmed id, reason, raw JSON and the run stamp."""
    return rejected.select(
        F.lit(source_table).alias("source_table"),
        F.trim(F.col(key_col)).alias("source_key"),
        F.col(REASON).alias("reject_reason"),
        raw_row_json(F.col(RAW)).alias("raw_row_json"),
        F.lit(rejected_at).cast("timestamp").alias("rejected_at"),
    )


def empty_quarantine(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "source_table string, source_key string, reject_reason string, raw_row_json string, "
            "rejected_at timestamp")
