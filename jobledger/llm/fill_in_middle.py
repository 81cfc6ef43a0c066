"""Fill-in-middle examples: texts cut into prefix, middle and suffix, and put into a new order.

The texts of an Arrow batch become lists of characters. Flattened with the row that each one came from, a
character has an ordinal in its text and with it a role: before, in or after the middle. The characters of
one role are picked out, gathered into lists of their rows again and joined to strings.

A text that is rearranged holds none of the marks, so the first mark of each kind ends the piece before it
and the original comes back exactly from the result and its form (``restored``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table
from jobledger.llm.words import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
BATCH_BYTES = 2 << 20


def characters(texts: pa.Array) -> pa.Array:
    """The code points of every text as a list of strings; null texts count as empty."""
    data, at = text_bytes(texts)
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    units = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)])
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(begins, at)), units)


def split_roles(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, cut after its ``first`` and ``second`` characters."""
    units = characters(texts)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begin = pc.cast(units.offsets.slice(0, len(units)), pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(begin, parent))
    after_first = pc.greater_equal(ordinal, pc.take(pa.array(first), parent))
    after_second = pc.greater_equal(ordinal, pc.take(pa.array(second), parent))
    sizes = (first, second - first, pc.list_value_length(units).to_numpy() - second)
    out = []
    for role, size in zip((pc.invert(after_first), pc.and_not(after_first, after_second), after_second), sizes):
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)])), pc.filter(flat, role))
        out.append(pc.binary_join(lists, pa.scalar("", pa.large_string())))
    return out


def rearrange(texts: pa.Array, draws: np.ndarray) -> pa.RecordBatch:
    """n, form, prefix_chars, middle_chars and output of every text, from four whole numbers for each."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = pc.utf8_length(texts).to_numpy().astype(np.int64)
    cuts = np.sort(draws[:2] % (n + 1), axis=0)
    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT)
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    rows = np.flatnonzero(~plain)
    prefix, middle, suffix = split_roles(texts.take(pa.array(rows)), cuts[0, rows], cuts[1, rows])
    marks = [pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, "")]
    p, s, m, nothing = marks
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    moved = pc.if_else(pa.array(suffix_first[rows]), spm, psm)
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return pa.RecordBatch.from_arrays([
        pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain),
        pc.replace_with_mask(texts, pa.array(~plain), moved).cast(pa.string())], names=["n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange_documents(documents: DataFrame, seed: str = "1") -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every row of ``documents`` (doc_id, text).

    Where a text is cut and which form it takes depend only on ``seed`` and its id, so a repeated run gives the
    same result. One text in ten stays plain, as do empty texts and those that hold a mark; of the others one
    in five has its suffix first. Null texts are empty, rows without an id share the choices of an empty id,
    and rows that repeat an id are cut by the same numbers. More columns are ignored, also those named like a
    result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            out = rearrange(batch.column("text"), np.stack([batch.column(f"draw_{i}").to_numpy() for i in range(4)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], names=["doc_id", *out.schema.names])

    rows = documents.select(F.col("doc_id").cast("long"), "text", *draws)
    return rows.mapInArrow(moved, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document of the corpus is rearranged, with checksums of the result and of the text rebuilt from it."""
    moved = rearrange_documents(table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
