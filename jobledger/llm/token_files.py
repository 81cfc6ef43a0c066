"""Token files: the ids of a corpus in document order, packed into the fewest bits the vocabulary allows.

The files are Parquet, so that Spark writes them through its commit protocol to any store. Each row is one
block of whole documents: ``part`` and ``block`` order the blocks, ``before`` is the number of ids ahead of
the block within its part, ``docs`` and ``sizes`` list the documents with their numbers of ids, and
``packed`` holds all ids of the block at ``bits`` bits each, least significant bit first. Every id has a
fixed width, so a range of ids can be unpacked without what is ahead of it.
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
from jobledger.llm.tables import shared_folder, table, vocabulary
from jobledger.llm.words import pieces

BLOCKS = "part int, block int, before long, bits int, docs array<long>, sizes array<long>, packed binary"


def width(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each; whole bytes are copied, other widths go through single bits."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first, last = start * bits // 8, -(-stop * bits // 8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8, last - first, first), bitorder="little")
    flat = flat[start * bits - 8 * first :][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(documents: DataFrame, path: str, vocabulary_file: str, vocabulary_size: int, end: int) -> None:
    """Encode every text and write the token files of ``documents`` (doc_id, text; more columns are ignored).

    Documents come in ascending ``doc_id``, null first; rows that repeat an id keep an order of their own that
    depends on the text alone. A null or empty text has the end id only. An empty table gives an empty file.
    """
    bits = width(vocabulary_size)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for block, batch in enumerate(pieces(batches, "text")):
            ids, first = encoder(vocabulary_file).encode_with_end(batch.column("text"), end)
            row = {"part": part, "block": block, "before": before, "bits": bits, "docs": batch.column("doc_id").to_pylist(), "sizes": np.diff(first), "packed": pack(ids, bits)}
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _BLOCK_TYPES], schema=_BLOCK_TYPES)
            before += len(ids)

    (documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
        .mapInArrow(blocks, BLOCKS).write.parquet(path))


_BLOCK_TYPES = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("bits", pa.int32()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("packed", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``: doc_id, start, n_tokens and ids_crc32."""
    files = spark.read.schema(BLOCKS).parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    sizes = {r.part: r.n for r in parts.collect()}
    ahead = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
                ids = unpack(row["packed"], row["bits"], 0, int(first[-1])).tobytes()
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(first.tolist(), first[1:].tolist())]
                start = first[:-1] + (ahead[row["part"]] + row["before"])
                yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.array(start), pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files of the corpus, and their checksum, as read back."""
    path = shared_folder(spark)
    write_token_files(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), 49_408, end=1)
    return read_token_files(spark, path)
