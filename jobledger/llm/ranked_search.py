"""Ranked lexical search: the documents of a corpus that answer each query text best.

Of a document only the terms that some item uses count, and of those only how often each occurs, besides the
document's length. Documents that agree in this (copies, but also texts that differ in other words) form a
class: they meet by a hash, are compared in full, and are scored once. The best classes of every item are
then opened again, their members in ascending doc_id.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Its weight w in a
corpus of N documents, df of which hold it, is floor(1000 * ln((2N + 2) / (2df + 1))). A document of n terms,
in a corpus of L terms, has the norm m = 75 + 25nN div L. A term that it holds tf times adds
w * (10^9 tf div (1000tf + 12m)) to its score for each time that the item uses it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.llm.tables import table, written
from jobledger.llm.words import pieces, rows_of, span_hashes, text_bytes, word_places

BEST = 20
# Items are searched for in blocks of about this many bytes of text, so what every task holds of them is bounded.
BLOCK_BYTES = 2 << 20
SCORED_AT_ONCE = 1 << 20

_IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Uses(NamedTuple):
    """Which items use each term of a block's vocabulary: those of term t are at first[t] to first[t + 1]."""

    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of every row, and the number of terms before each row; null texts count as empty."""
    data, at = text_bytes(column)
    start, end, first = word_places(np.where(_IN_TERM[data], data, 32), at)
    return span_hashes(data, start, end), first


def vocabulary_of(texts: list[str | None]) -> tuple[np.ndarray, Uses]:
    """The terms of a block of items as ascending hashes, and which items use them."""
    hashes, first = term_hashes(pa.array(texts, pa.large_string()))
    terms, term = np.unique(hashes, return_inverse=True)
    use, times = np.unique(np.stack([term, rows_of(first)]), axis=1, return_counts=True)
    return terms, Uses(np.searchsorted(use[0], np.arange(len(terms) + 1)), use[1], times)


def bags(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (terms in all) and bag of every document that has a term.

    A bag lists the terms that are among ``terms`` with their occurrences, as pairs of 32-bit numbers in
    ascending order.
    """

    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, first = term_hashes(batch.column("text"))
            near = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[near] == hashes
            key, count = np.unique(rows_of(first)[known] * len(terms) + near[known], return_counts=True)
            pairs = np.stack([key % len(terms), count], axis=1).astype("<u4")
            ends = 8 * np.searchsorted(key, np.arange(batch.num_rows + 1) * len(terms))
            bag = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())])
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), bag.cast(pa.binary())], names=["doc_id", "n", "bag"])
            yield out.filter(pa.array(np.diff(first) > 0))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(bagged, "doc_id long, n long, bag binary")


def postings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of everything in a column of bags."""
    data, at = text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
    term, tf = data.view("<u4").reshape(-1, 2).T.astype(np.int64)
    return rows_of(at // 8), term, tf


def document_counts(bagged: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each of the ``size`` terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(postings(batch.column("bag"))[1], minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    found = np.zeros(size, np.int64)
    for row in bagged.select("bag").mapInArrow(counted, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        found[row.term] = row.df
    return found


def bag_classes(bagged: DataFrame, documents: int, terms: int, best: int) -> DataFrame:
    """m, bag and members of each class: its first ``best`` doc_ids in ascending order.

    Members beyond those can be in no result. Spark keeps the first of each class before it shuffles, so a
    class may hold any share of all documents.
    """
    # 25nN passes 64 bits in a large corpus of long documents.
    norm = F.expr(f"(cast({25 * documents} as decimal(38,0)) * n) div cast({terms} as decimal(38,0))")
    rows = bagged.where(F.length("bag") > 0).select("doc_id", "bag", (75 + norm).alias("m"))
    same = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    first = rows.withColumn("hash", F.xxhash64("m", "bag")).withColumn("place", place).where(F.col("place") <= best)
    return first.groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("own")).select("m", "bag", F.col("own.doc_id").alias("members"))


def best_classes(classes: DataFrame, uses: Uses, weights: np.ndarray, items: int, best: int) -> DataFrame:
    """item (its number), score and members of the ``best`` classes of each item in every partition.

    Classes of equal score are taken by their first members.
    """
    step = max(1, SCORED_AT_ONCE // max(items, 1))

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        row, term, tf = postings(batch.column("bag"))
        m = batch.column("m").to_numpy()[row]
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        count = uses.first[term + 1] - uses.first[term]
        use = np.repeat(uses.first[term] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        out = np.zeros(batch.num_rows * items, np.int64)
        np.add.at(out, np.repeat(row, count) * items + uses.item[use], np.repeat(gain, count) * uses.times[use])
        return out.reshape(batch.num_rows, items)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, lead, own = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object)
        least = np.ones(items, np.int64)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            found = scores(batch)
            row, new = np.nonzero(found >= least)
            if not len(row):
                continue
            some, at = np.unique(row, return_inverse=True)
            members = np.empty(len(some), object)
            members[:] = batch.column("members").take(pa.array(some)).to_pylist()
            # A missing doc_id comes before all others.
            leads = np.array([np.iinfo(np.int64).min if m[0] is None else m[0] for m in members])
            item, score = np.append(item, new), np.append(score, found[row, new])
            lead, own = np.append(lead, leads[at]), np.append(own, members[at])
            order = np.lexsort((lead, -score, item))
            place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            order, last = order[place < best], order[place == best - 1]
            least[item[last]] = score[last]
            item, score, lead, own = item[order], score[order], lead[order], own[order]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(own.tolist(), pa.list_(pa.int64()))], names=["item", "score", "members"])

    return classes.mapInArrow(chosen, "item long, score long, members array<long>")


def _search_block(documents: DataFrame, items: list, best: int) -> DataFrame | None:
    """The result for one block of items; none if they have no terms."""
    terms, uses = vocabulary_of([i.text for i in items])
    if not len(terms):
        return None
    bagged = written(bags(documents, terms))
    count, length = bagged.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = document_counts(bagged, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    found = best_classes(bag_classes(bagged, count, length, best), uses, weights, len(items), best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    ranked = found.select("item", "score", F.explode("members").alias("doc_id")).withColumn("rank", rank).where(F.col("rank") <= best)
    names = documents.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item long, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents of every item with a score above 0.

    Both tables have a text and an id (doc_id, item_id); more columns are ignored. Equal scores are ordered by
    doc_id, a missing one first. Items without terms have no rows, and items that repeat an id are ranked one
    by one, as are documents that repeat one. Null texts have no terms.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    results = [_search_block(documents, items.where(block == b).collect(), best) for b in range(blocks)]
    results = [r for r in results if r is not None]
    if not results:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the corpus for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
