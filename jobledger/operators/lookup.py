"""Parent lookups.

Joins carry no broadcast hints: adaptive execution sees the true size of each
side at run time, broadcasts a small one and splits skewed keys of large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.sources.layers import settled


def key_set(parent: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null parent keys under a new name, with a presence flag."""
    return (parent.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
            .withColumn(f"{alias}__found", F.lit(True)))


def flag_exists(child: DataFrame, child_key: Column | str, parent: DataFrame, parent_key: str,
                flag: str) -> DataFrame:
    """Adds boolean `flag`: true when the child's key is among the parent's keys.

    Parent keys are de-duplicated first, so a repeated parent id never
    multiplies child rows.
    """
    alias = f"__{flag}_key"
    keys = key_set(parent, parent_key, alias)
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    joined = child.join(keys, ck == F.col(alias), "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"{alias}__found"), F.lit(False))).drop(
        alias, f"{alias}__found")


def flag_exists_in_large(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """`flag_exists` for a parent that may be too long to send to every task, as purchase lines are for their receipts.

    Only the keys of both are shuffled. The keys that the parent lacks are written, and the rows of the child,
    which are much wider, meet those few.
    """
    alias = f"__{flag}_key"
    named = child.select(F.col(child_key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    strays = settled(named.join(parent.select(parent_key), F.col(alias) == F.col(parent_key), "left_anti"))
    return (child.join(strays, F.col(child_key) == F.col(alias), "left")
            .withColumn(flag, F.col(child_key).isNotNull() & F.col(alias).isNull()).drop(alias))


def lookup(child: DataFrame, dim: DataFrame, on: list[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Joins a dimension by (child column, dimension column) pairs."""
    return child.join(dim, [F.col(c) == dim[k] for c, k in on], how)
