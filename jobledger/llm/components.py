"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.tables import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of ``links`` (a, b: long).

    Each pass ties the larger neighbours of every node to its smallest one, then the smaller ones, until the
    links form stars. The number of passes grows with the logarithm of the longest path. Minima are combined
    before the shuffle and the joins can be split, so a node with very many links does not slow a pass.
    """
    now, seen = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        sign = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if sign == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select("b", "b").distinct())
        seen = sign
        ways = _both_ways(now)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = written(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
