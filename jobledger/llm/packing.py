"""Best-fit packing of documents into training sequences under several capacities at once.

A sequence has a capacity of tokens, of documents and of attention cost (the squared lengths of its pieces,
as attention stays within a document). Each piece, longest first, goes to the open sequence whose remaining
capacities fit it best: the largest weighted dot product of needs and remains, or the smallest norm of what
would remain. A sequence that cannot hold the piece under any one capacity is never chosen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.encoding import encoder
from jobledger.llm.tables import table, vocabulary
from jobledger.llm.words import pieces

TOKENS = 1024
GROUP = 8_192
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float] = (1.0, 1.0, 1.0), by: str = "norm") -> np.ndarray:
    """The sequence, numbered from 0, of each piece; every piece must fit an empty sequence.

    Needs and remains are fractions of the capacities. ``weights`` say how much each of tokens, documents and
    attention cost counts in the choice; all three always limit it. Ties go to the oldest sequence.
    """
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / np.asarray(capacities, float)
    if len(needs) and needs.max() > 1:
        raise ValueError("a piece exceeds a capacity of an empty sequence")
    out = np.empty(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    opened = open_now = 0
    least = needs.min(axis=0) - 1e-12 if len(needs) else None
    w = np.asarray(weights)
    for i in np.argsort(-lengths, kind="stable"):
        need, now = needs[i], left[:open_now]
        fits = np.flatnonzero((now >= need - 1e-12).all(axis=1))
        if len(fits):
            rest = now[fits]
            score = -(rest @ (w * need)) if by == "dot" else ((rest - need) ** 2) @ w
            j = fits[np.argmin(score)]
        else:
            j, open_now = open_now, open_now + 1
            left[j], names[j] = 1.0, opened
            opened += 1
        out[i] = names[j]
        left[j] -= need
        if (left[j] < least).any():
            open_now -= 1
            left[j:open_now], names[j:open_now] = left[j + 1 : open_now + 1].copy(), names[j + 1 : open_now + 1].copy()
    return out


def pieces_of(documents: DataFrame, vocabulary_file: str, end: int, limit: int = TOKENS) -> DataFrame:
    """Pieces of at most ``limit`` ids of every document; only the first may be shorter than its document allows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids, first = encoder(vocabulary_file).encode_with_end(batch.column("text"), end)
            n = np.diff(first)
            count = -(-n // limit)
            row = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            stop = n[row] - (count[row] - 1 - piece) * limit
            start = np.maximum(stop - limit, 0)
            data = memoryview(ids.astype("<u4").tobytes())
            at = first[row]
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((at + start).tolist(), (at + stop).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_pieces(cut: DataFrame, tokens: int = TOKENS, documents: int = TOKENS, cost: float = float(TOKENS**2)) -> DataFrame:
    """Add sequence_id and offset to pieces, which Spark deals out in large groups that are packed apart.

    A group is a run of rows in the order of a hash, so a repeated run of a task gives the same sequences.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held, n = TaskContext.get().partitionId() << 32, [], 0

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal base
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            lengths = rows.column("length").to_numpy()
            place = best_fit(lengths, (tokens, documents, cost))
            order = np.argsort(place, kind="stable")
            sizes = lengths[order]
            before = np.cumsum(sizes) - sizes
            new = np.flatnonzero(np.diff(place[order], prepend=-1))
            offset = np.empty(len(order), np.int64)
            offset[order] = before - np.repeat(before[new], np.diff(np.append(new, len(order))))
            out = pa.RecordBatch.from_arrays([*rows.columns, pa.array(place + base), pa.array(offset)], names=[*rows.schema.names, "sequence_id", "offset"])
            base += int(place.max()) + 1
            return out

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, GROUP - n)
                held.append(part)
                n, batch = n + part.num_rows, batch.slice(part.num_rows)
                if n == GROUP:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = cut.repartition(key).sortWithinPartitions(key, "doc_id", "piece", "ids_crc32", "length")
    return dealt.mapInArrow(fill, PIECES + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack every document (doc_id, text; more columns are ignored) into sequences of 1024 tokens.

    A null or empty text is its end id alone. Rows that repeat an id are packed as documents of their own.
    """
    return pack_pieces(pieces_of(documents, vocabulary("byte_bpe_50k.json"), end=2))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of every document of the corpus in training sequences."""
    return pack_documents(table(spark, folder, "documents"))
