"""Documents whose sets of word shingles have a Jaccard similarity of 0.75 or more, by PartEnum signatures.

Two sets that similar differ in at most a seventh of their summed sizes. For each band of sizes the domain of
shingles is dealt into parts of two halves each, and the subsets of a part that leave out one half are
enumerated: as there are more halves than differences, similar sets of a band agree in some half, and a hash
of its content is a signature that they share. A set near the upper end of its band takes part in the next.

How many signatures a similar pair must share follows from the same count. A set with fewer signatures that
any other set has is alone, and of the others only the rarest that can matter are kept. Sets that still share
one form candidate groups, within which the exact sizes of all intersections decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.llm.components import connected
from jobledger.llm.tables import table, written
from jobledger.llm.words import mixed, pieces, shingles, word_hashes

WORDS = 5
BLOCK = 1024
#: Shingles for each task that looks for shared signatures.
SHINGLES_AT_ONCE = 2 << 20
_MARK = 0x9E3779B97F4A7C15


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all rows in ascending order within each, and their number before each row."""
    words, first = word_hashes(column)
    sets = [np.unique(shingles(words[a:b], WORDS)) for a, b in zip(first.tolist(), first[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(list(map(len, sets)), dtype=np.int64)])


def set_keys(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set as a signed number."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements + np.uint64(_MARK)), dtype=np.uint64)])
    return mixed(np.diff(sums[first]) + np.diff(first).astype(np.uint64)).view(np.int64)


def halves(band: np.ndarray) -> np.ndarray:
    """Into how many halves the domain is dealt for sets of 2**band to 2**(band + 1) - 1 shingles."""
    return np.ceil(0.4 * 2.0 ** (band + 1)).astype(np.int64) + 2


def signatures(elements: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Signatures with the run of each, in order; then row, kind and least number of shared signatures of each run.

    A run is one set under one kind, which stands for a band and a way of dealing. Where so many halves are empty that a similar
    set need not share a full one, the set is also dealt in the next way; it suffices for a pair that this
    ends for one of the two. Sets of one or two shingles are similar to equal ones only and have no runs.
    """
    sizes = np.diff(first)
    own = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    rows = np.flatnonzero(sizes > 2)
    above = rows[2 * sizes[rows] >= 3 * 2 ** own[rows]]
    rows, bands = np.concatenate([rows, above]), np.concatenate([own[rows], own[above] + 1])
    way = 0
    while len(rows):
        count, parts = sizes[rows], halves(bands)
        run = np.repeat(np.arange(len(rows)), count)
        own_elements = elements[np.arange(count.sum()) + np.repeat(first[rows] - np.cumsum(count) + count, count)]
        salt = np.uint64((way + 1) * _MARK % (1 << 64))
        half = (mixed(own_elements ^ salt) % parts[run].astype(np.uint64)).astype(np.int64)
        place = half + np.repeat(np.cumsum(parts) - parts, count)
        order = np.argsort(place)
        new = np.flatnonzero(np.diff(place[order], prepend=-1))
        content = np.add.reduceat(mixed(own_elements + salt)[order], new)
        run, half = run[order[new]], half[order[new]]
        found = mixed(content ^ mixed(half.astype(np.uint64) * np.uint64(64) + bands[run].astype(np.uint64) + salt))
        least = np.bincount(run, minlength=len(rows)) - sizes[rows] // 3
        yield found, run, rows, (bands + 64 * way).astype(np.int32), least.astype(np.int32)
        rows, bands, way = rows[least < 1], bands[least < 1], way + 1


def _sets(documents: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            elements, first = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(set_keys(elements, first))], names=["doc_id", "n_shingles", "set_key"])

    return documents.mapInArrow(measure, "doc_id long, n_shingles long, set_key long")


def _shared_signatures(documents: DataFrame, parts: int) -> DataFrame:
    """set_key, kind, least, signature and sets for the signatures that more than one set has.

    Signatures travel packed, as one row for each batch of texts and each of the ``parts`` of their range.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            elements, first = shingle_sets(batch.column("text"))
            keys = set_keys(elements, first)
            once = np.unique(keys, return_index=True)[1]
            elements = np.concatenate([np.zeros(0, np.uint64), *(elements[first[i] : first[i + 1]] for i in once)])
            first = np.concatenate([[0], np.cumsum(np.diff(first)[once])])
            for found, run, row, kind, least in signatures(elements, first):
                part = (found % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                short = (found >> np.uint64(32)).astype(np.uint32)[order]
                rows = []
                for p, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
                    if b > a:
                        used, count = np.unique(run[order[a:b]], return_counts=True)
                        rows.append((p, *(x.tobytes() for x in (short[a:b], count.astype(np.int32), keys[once][row[used]], kind[used], least[used]))))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _PACKED)], schema=_PACKED) if rows else pa.RecordBatch.from_pylist([], _PACKED)

    def meet(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        read = lambda name, kind: [np.frombuffer(x, kind) for x in group.column(name).to_pylist()]
        short, count, keys, kinds, least = (np.concatenate(read(name, kind)) for name, kind in (("short", np.uint32), ("count", np.int32), ("keys", np.int64), ("kinds", np.int32), ("least", np.int32)))
        line = np.repeat(np.arange(len(count)), count)
        order = np.argsort(short, kind="stable")
        begins = np.flatnonzero(np.diff(short[order].astype(np.int64), prepend=-1))
        count = np.diff(np.append(begins, len(order)))
        order = order[np.repeat(count > 1, count)]
        short, line = short[order], line[order]
        order = np.lexsort((kinds[line], keys[line], short))
        short, line = short[order], line[order]
        same = (np.diff(short.astype(np.int64), prepend=-1) == 0) & (np.diff(keys[line], prepend=0) == 0) & (np.diff(kinds[line], prepend=-1) == 0)
        short, line = short[~same], line[~same]
        _, which, count = np.unique(short, return_inverse=True, return_counts=True)
        sets = count[which] if len(which) else count
        keep = sets > 1
        line = line[keep]
        return pa.table([pa.array(keys[line]), pa.array(kinds[line]), pa.array(least[line]), pa.array(short[keep].astype(np.int64) * parts + part), pa.array(sets[keep])], names=["set_key", "kind", "least", "signature", "sets"])

    packed = documents.mapInArrow(deal, "part int, short binary, count binary, keys binary, kinds binary, least binary")
    return packed.groupBy("part").applyInArrow(meet, "set_key long, kind int, least int, signature long, sets long")


_PACKED = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("short", "count", "keys", "kinds", "least"))])


def _candidate_groups(documents: DataFrame, parts: int) -> DataFrame:
    """set_key and the candidate group of each set that may have a similar one."""
    run = Window.partitionBy("set_key", "kind")
    ranked = (_shared_signatures(documents, parts).withColumn("n", F.count("*").over(run)).where("n >= least")
              .withColumn("place", F.row_number().over(run.orderBy("sets", "signature")))
              .where(F.col("place") <= F.col("n") - F.greatest("least", F.lit(1)) + 1).select("signature", "set_key"))
    kept = written(ranked)
    first = kept.groupBy("signature").agg(F.min("set_key").alias("b"))
    links = kept.join(first, "signature").select(F.col("set_key").alias("a"), "b").where("a <> b")
    return connected(links).select(F.col("node").alias("set_key"), F.col("component").alias("family"))


def linked_in(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first one that it reaches by links; exact, from the sizes of all intersections."""
    n, sizes = len(sets), np.array(list(map(len, sets)))
    values, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    both = count[which] > 1
    rows, columns = np.repeat(np.arange(n), sizes)[both], place[which[both]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((n, n), np.float32)
    for a in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        low, high = np.searchsorted(columns, [a, a + 4096])
        has = np.zeros((n, min(4096, int(columns[-1]) + 1 - a)), np.float32)
        has[rows[low:high], columns[low:high] - a] = 1
        shared += has @ has.T
    linked = 100 * shared >= 75 * (sizes[:, None] + sizes - shared)
    label = np.arange(n)
    while True:
        new = np.where(linked, label, n).min(axis=1)
        new = np.minimum(new, label)[np.minimum(new, label)]
        if (new == label).all():
            return label
        label = new


def _links(documents: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links between sets that join up exactly those that similar pairs join up.

    A large candidate group is cut into blocks, and each two blocks meet in a task of their own.
    """
    holders = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "family").join(holders, "set_key")
    texts = documents.join(members, "doc_id").select("text", "set_key", "family", "blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            elements, first = shingle_sets(batch.column("text"))
            same = pa.array(set_keys(elements, first) == batch.column("set_key").to_numpy())
            content = pa.array([elements[a:b].tobytes() for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("set_key", "family", "blocks")), content], names=["set_key", "family", "blocks", "content"]).filter(same)

    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    dealt = (texts.mapInArrow(read, "set_key long, family long, blocks int, content binary").withColumn("own", own)
             .withColumn("other", F.explode(others)).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def verify(group: pa.Table) -> pa.Table:
        keys, at = np.unique(group.column("set_key").to_numpy(), return_index=True)
        content = group.column("content")
        label = linked_in([np.frombuffer(content[int(i)].as_py(), np.uint64) for i in at])
        far = label != np.arange(len(label))
        return pa.table([pa.array(keys[far]), pa.array(keys[label[far]])], names=["a", "b"])

    return dealt.select("family", "low", "high", "set_key", "content").groupBy("family", "low", "high").applyInArrow(verify, "a long, b long")


def similar_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, for every row of ``documents``.

    ``documents`` has doc_id and text; more columns are ignored. Documents link at a similarity of 0.75 or
    more; equal sets always do. A text without words has no shingles and its own component. Rows that repeat
    an id are documents of their own, and rows without an id never name a component that has another.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = written(_sets(documents))
    full = sets.where("n_shingles > 0")
    # A set has no more signatures than shingles in each of two bands, so this bounds what a task holds.
    parts = 1 + (full.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_AT_ONCE
    found = connected(_links(documents, full, written(_candidate_groups(documents, parts))))
    grouped = written(full.join(found, full.set_key == found.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "set_key").alias("c")))
    names = grouped.groupBy("c").agg(F.min("doc_id").alias("component_id"))
    empty = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(names, "c").select("doc_id", "n_shingles", "component_id").unionAll(empty)


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are the first, by doc_id, of their group.

    Rows without an id all stay; rows that share an id go together, if one of them has a smaller one in its group.
    """
    found = similar_groups(documents).where("doc_id <> component_id").select("doc_id")
    return documents.join(found.distinct(), "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return similar_groups(table(spark, folder, "documents"))
