"""Keep one row per key, skew-safe.

The usual `row_number() over (partition by key order by ...)` sorts every row
of a key in one task, so a key holding a third of the table (for example all
rows with a null invoice number) lands on one executor. This operator uses
aggregations instead, which combine map-side before shuffling:

0. keys are counted; rows of keys seen once pass through untouched and unshuffled;
1. exact copies collapse into one row with a copy count;
2. the winner per key is the smallest (order columns, raw JSON) struct;
3. each distinct row is joined to its key's winner (one row per key, so a hot
   key only meets a single-row partner, which adaptive execution can split);
4. the winner is kept once; every other copy becomes a duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.quarantine import RAW, REASON
from jobledger.sources.layers import settled


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (kept, duplicates).

    Rows sharing `keys` (nulls compare equal, as in a window partition) keep the
    one with the smallest `order` values; ties are broken by the remaining
    columns in their order (nulls first), then by the raw row, so the
    choice is deterministic. `df` must carry the raw-row struct. Duplicates
    keep every column and appear once per discarded copy.
    """
    cols = df.columns
    # Only keys that occur more than once need the full comparison. Counting
    # shuffles the key columns alone. The repeated keys are written, so Spark knows
    # how few they are and sends them to the rows instead of sorting all rows to meet them.
    key_alias0 = [f"__r{i}" for i in range(len(keys))]
    repeated = settled(df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, key_alias0)])
                       .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n"))
    on_repeated = [df[k].eqNullSafe(repeated[a]) for k, a in zip(keys, key_alias0)]
    singles = df.join(repeated, on_repeated, "left_anti")
    copies = "__copies"
    distinct = settled(df.join(repeated, on_repeated, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)))
    rest = [c for c in cols if c not in order and c not in keys and c not in (RAW, REASON)]
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest], F.col(RAW))
    key_alias = [f"__k{i}" for i in range(len(keys))]
    winners = distinct.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)]).agg(
        F.min(rank)[RAW].alias("__winner"))
    cond = [distinct[k].eqNullSafe(winners[a]) for k, a in zip(keys, key_alias)]
    joined = distinct.join(winners, cond, "inner")
    is_winner = F.col(RAW).eqNullSafe(F.col("__winner"))
    kept = singles.unionByName(joined.where(is_winner).select(*cols))
    n_dup = F.col(copies) - F.when(is_winner, 1).otherwise(0)
    dups = (joined.where(n_dup > 0)
            .withColumn("__i", F.explode(F.sequence(F.lit(1), n_dup.cast("int"))))
            .select(*cols))
    return kept, dups
