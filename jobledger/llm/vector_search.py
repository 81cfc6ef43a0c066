"""Exact top-k inner products from an impact-ordered index of integer vectors.

Spark deals the vectors to shards of bounded size. A shard's index lists its postings in segments, one for
each dimension and quantised impact, from the largest impact to the smallest. A search adds up whole
segments in that order for a block of queries. What is still missing from a vector's score is at most the
query's norm times the norm of the part not yet added, so at some impact all but a few vectors are proven
out of the k best. Only then does the search stop; the few that are left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.llm.tables import table, written

SHARD = 4096
QUERIES = 512
IMPACTS = 64
#: Impacts after which the search tests whether it can stop: all of the small ones, where most is added up.
TESTS = (4, 2, 1)
FEW = 4


class Shard:
    """The impact-ordered index of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        exact = vectors.astype(float)
        self.step = max(float(np.abs(exact).max(initial=0)), 1.0) / IMPACTS
        levels = np.rint(exact / self.step).astype(np.int64)
        docs, dims = np.nonzero(levels)
        impact = levels[docs, dims]
        order = np.lexsort((docs, dims, impact, -np.abs(impact)))
        self.docs, dims, impact = docs[order], dims[order], impact[order]
        new = np.flatnonzero(np.diff(dims, prepend=-1) | np.diff(impact, prepend=0))
        self.begins, self.dims, self.impacts = np.append(new, len(self.docs)), dims[new], impact[new]
        self.missing = {}
        for test in TESTS:
            rest = exact - np.where(np.abs(levels) >= test, levels, 0) * self.step
            self.missing[test] = np.sqrt((rest**2).sum(axis=1))
        self.slack = 1e-5 * np.sqrt((exact**2).sum(axis=1))

    def possible(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and query, as places, that hold every member of each query's k best."""
        n, norms = len(self.ids), np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        if n <= k:
            return tuple(x.ravel() for x in np.indices((n, len(queries))))
        sums = np.zeros((n, len(queries)), np.float32)
        weights = np.ascontiguousarray(queries.T * self.step, np.float32)
        at = 0
        for test in TESTS:
            while at < len(self.dims) and abs(self.impacts[at]) >= test:
                sums[self.docs[self.begins[at] : self.begins[at + 1]]] += self.impacts[at] * weights[self.dims[at]]
                at += 1
            most = np.outer(self.missing[test] + self.slack, norms) + 1e-3
            least = np.partition(sums - most, n - k, axis=0)[n - k]
            inside = sums + most >= least
            if test == TESTS[-1] or inside.sum() <= FEW * k * len(queries):
                break
        return np.nonzero(inside)

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """query id, vector id and score of each query's k best vectors other than the one of its own id."""
        docs, rows = self.possible(queries, k + 1)
        other = self.ids[docs] != ids[rows]
        docs, rows = docs[other], rows[other]
        scores = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", self.vectors[docs[a : a + 65_536]], queries[rows[a : a + 65_536]]) for a in range(0, len(docs), 65_536))])
        order = np.lexsort((self.ids[docs], -scores, rows))
        docs, rows, scores = docs[order], rows[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        return ids[rows[place < k]], self.ids[docs[place < k]], scores[place < k]


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component, for vectors and ids without nulls, NaN or infinity.

    An id that repeats keeps the smallest of its vectors, by their first difference.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return sound.select(F.col("vec_id").cast("long"), numbers.alias("numbers")).groupBy("vec_id").agg(F.min("numbers").alias("numbers"))


def _blocks(vectors: DataFrame, count: int, size: int, name: str) -> DataFrame:
    """Rows of about ``size`` vectors each: their ids, and their numbers padded with zeros to one length."""
    blocks = max(1, -(-count // size))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        matrix = np.zeros((len(rows), max(map(len, rows["numbers"]))), np.int64)
        for line, numbers in zip(matrix, rows["numbers"]):
            line[: len(numbers)] = numbers
        return pd.DataFrame({name: [rows[name].iloc[0]], f"{name}_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], f"{name}_numbers": [matrix.tobytes()]})

    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy(name).applyInPandas(gather, f"{name} int, {name}_ids binary, {name}_numbers binary")


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; more columns are ignored. See ``integer_vectors`` for those that
    take part. Shorter vectors count as padded with zeros. Equal scores rank by vec_id.
    """
    known = written(integer_vectors(vectors, scale))
    queries = known.where(is_query)
    n = known.count()
    shards = _blocks(known, n, SHARD, "shard")
    asked = _blocks(queries, queries.count(), QUERIES, "block")
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n // SHARD)) - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, own = (np.frombuffer(row[f"{x}_ids"], np.int64) for x in ("block", "shard"))
                asked, held = _same_width(*(np.frombuffer(row[f"{x}_numbers"], np.int64).reshape(len(y), -1) for x, y in (("block", ids), ("shard", own))))
                if (row["shard"], held.shape) != last:
                    last, shard = (row["shard"], held.shape), Shard(own, held)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in shard.best(ids, asked, k)], names=["query_id", "vec_id", "score"])

    found = everywhere.join(shards, "shard").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the corpus among all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
