"""Text quality by kernel ridge regression on document statistics.

Each text becomes a few statistics (shares of kinds of characters, word lengths, repeated words). Random
Fourier features of the standardised statistics approximate a Gaussian kernel; each partition sums its part
of the normal equations, and the small system is solved once. Isotonic regression then turns the raw scores
into the share of good texts among labelled ones with such a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table, written
from jobledger.llm.words import pieces, rows_of, span_hashes, text_bytes, word_places

FEATURES = 256
WIDTH = 2.5
RIDGE = 1e-3
BINS = 1000
KEPT = 0.3

_BYTES = np.arange(256)
_SYMBOLS = b"#$%&*+<=>@\\^_`{}~"
KINDS = {
    "upper case": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "line end": _BYTES == 10,
    "stop": np.isin(_BYTES, list(b".,;:'\"()-")),
    "call": np.isin(_BYTES, list(b"!?")),
    "symbol": np.isin(_BYTES, list(_SYMBOLS)),
    "bar": np.isin(_BYTES, list(b"|/[]")),
}
SIZE = len(KINDS) + 7


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty or null text has zeros."""
    data, at = text_bytes(column)
    n = np.maximum(np.diff(at), 1)
    shares = [np.diff(np.searchsorted(np.flatnonzero(kind[data]), at)) / n for kind in KINDS.values()]
    start, end, first = word_places(data, at)
    words, rows = np.maximum(np.diff(first), 1), rows_of(first)
    hashes = span_hashes(data, start, end)
    per_word = lambda values, rows: np.bincount(rows, values, len(column)) / words
    repeats = []
    for lag in (1, 2, 3):
        same = (hashes[lag:] == hashes[:-lag]) & (rows[lag:] == rows[:-lag])
        repeats.append(per_word(same.astype(float), rows[lag:]))
    length = (end - start).astype(float)
    mean = per_word(length, rows)
    spread = np.sqrt(np.maximum(per_word(length**2, rows) - mean**2, 0))
    roots = [np.sqrt(x) for x in (*shares, *repeats)]
    return np.stack([*roots, mean / 10, spread / 10, per_word((length > 30).astype(float), rows), np.log1p(np.diff(first)) / 10], axis=1)


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, stats for every row of ``documents`` (doc_id, text; more columns are ignored)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            flat = pa.array(statistics(batch.column("text")).ravel())
            stats = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SIZE), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats], names=["doc_id", "stats"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


def increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall, by pooling neighbours that do."""
    pools: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist()):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            p = pools[-1]
            pools[-1] = [(p[0] * p[1] + v * w) / (p[1] + w), p[1] + w, p[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


@dataclass
class QualityModel:
    """A fitted scorer; without any labelled text every score is one half."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        w = random.normal(0, 1 / WIDTH, (SIZE, FEATURES))
        phase = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((stats - self.mean) / self.scale @ w + phase) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(stats), 0.5)
        return np.interp(self.raw(stats), self.edges, self.levels)


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def _summed(labelled: DataFrame, sums) -> np.ndarray | None:
    """The sum over all partitions of ``sums(stats, labels)``, an array of one fixed shape."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = sums(_array(batch.column("stats")), batch.column("quality").to_numpy(zero_copy_only=False).astype(float))
                total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array([row.tolist() for row in total], pa.list_(pa.float64()))], names=["line", "sums"])

    parts = labelled.mapInArrow(part, "line int, sums array<double>")
    add = lambda: F.aggregate(F.collect_list("sums"), F.transform(F.first("sums"), lambda x: x * 0), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows = parts.groupBy("line").agg(add().alias("sums")).collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.line)]) if rows else None


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``labelled`` (stats, quality 0 or 1)."""
    moments = _summed(labelled, lambda x, y: np.stack([np.ones(SIZE) * len(x), x.sum(axis=0), (x**2).sum(axis=0)]))
    if moments is None:
        return QualityModel(np.zeros(SIZE), np.ones(SIZE))
    n, mean = moments[0, 0], moments[1] / moments[0]
    model = QualityModel(mean, np.sqrt(np.maximum(moments[2] / n - mean**2, 0)) + 1e-3)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = model.features(x)
        return np.hstack([f.T @ f, (f.T @ y)[:, None]])

    sums = _summed(labelled, equations)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), sums[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        b = np.clip((model.raw(x) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(b, minlength=BINS), np.bincount(b, y, BINS)])

    count, good = _summed(labelled, histogram)
    full = count > 0
    model.edges = (np.flatnonzero(full) + 0.5) * 2 / BINS - 0.5
    model.levels = increasing(good[full] / count[full], count[full])
    return model


def score_documents(documents: DataFrame, labels: DataFrame, held_out=lambda doc_id: F.lit(False)) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents`` (doc_id, text).

    The model learns from ``labels`` (doc_id, quality) of documents for which ``held_out`` is false; labels
    that are null or repeat for an id count once for each row. More columns of either table are ignored.
    """
    stats = written(document_statistics(documents)).withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    model = fit(written(stats.where("not held_out").join(known, "doc_id").select("stats", "quality")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = model.score(_array(batch.column("stats"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(s), pa.array((s >= KEPT).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return stats.select("doc_id", "held_out", "stats").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text and any others) that a model of all their labels does not reject.

    Null and empty texts are judged alike, by statistics that are all zero. Without any label all rows stay.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    model = fit(written(document_statistics(documents).join(known, "doc_id").select("stats", "quality")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= KEPT))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the corpus, learned from four fifths of the labelled ones."""
    fifth = lambda doc_id: F.crc32(doc_id.cast("string")) % 5 == 0
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), fifth)
