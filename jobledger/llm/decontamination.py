"""Benchmark items in documents, found up to edits by embedding edit distance in Hamming distance.

A random walk reads a window of words: each step writes the word it stands on, and a random bit of that word
says whether it moves on. Two windows that differ by few edits soon walk in step again, so their outputs
differ in few places. Some places of the output, drawn at random, form a key; over enough tables of such
keys, a window close to a benchmark item shares a key with it at the wanted recall. The edit distance of
every pair found is then computed exactly.

Windows are as long as the items they are held against, in classes by powers of two. They begin at every
few words of a document and at every word of an item, so each occurrence holds several of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table
from jobledger.llm.words import mixed, pieces, shingles, word_hashes

SHORTEST = 8
LONGEST = 64
EDITS = 0.25
RECALL = 0.99
AGREEMENT = 0.8
PLACES = 5
WALKS = 2
ITEMS_AT_ONCE = 20_000
_BITMAP = 22


def tables_needed(recall: float, agreement: float, places: int) -> int:
    """Tables after which a pair whose outputs agree in a share of places has met with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**places))


def walk_keys(words: np.ndarray, starts: np.ndarray, steps: int, tables: int) -> np.ndarray:
    """One key for each table and each window of ``words`` that begins at ``starts``."""
    words = np.concatenate([words, np.zeros(steps + 1, np.uint64)])
    keys = np.zeros((tables, len(starts)), np.uint64)
    random = np.random.default_rng(steps)
    for walk in range(WALKS):
        own = range(walk, tables, WALKS)
        drawn = {t: set(random.choice(steps, min(PLACES, steps), replace=False).tolist()) for t in own}
        salt = random.integers(1, 1 << 63, steps, dtype=np.uint64) | np.uint64(1)
        at = starts.copy()
        for step in range(max(max(x) for x in drawn.values()) + 1):
            word = words[at]
            for t in own:
                if step in drawn[t]:
                    keys[t] += word * salt[step]
            at += ((word * salt[step]) >> np.uint64(63)).astype(np.int64)
    return mixed(keys)


def edits_within(item: np.ndarray, region: np.ndarray) -> int:
    """The fewest edits that turn ``item`` into some part of ``region``, in words."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (region != word))
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


@dataclass
class ItemClass:
    """The items of one window size and the keys of their windows."""

    size: int
    items: list[tuple[int, np.ndarray]]

    def __post_init__(self) -> None:
        self.step = max(1, self.size // 4)
        self.tables = tables_needed(RECALL, AGREEMENT, PLACES)
        starts = [range(len(words) - self.size // 2 + 1) for _, words in self.items]
        self.shifts = np.concatenate([np.asarray(r) for r in starts])
        self.owner = np.repeat(np.arange(len(self.items)), list(map(len, starts)))
        keys = [walk_keys(words, np.asarray(r), self.size, self.tables) for (_, words), r in zip(self.items, starts)]
        self.keys = np.concatenate(keys, axis=1)
        self.order = np.argsort(self.keys, axis=1)
        self.keys = np.take_along_axis(self.keys, self.order, axis=1)
        # One bit for each beginning of a key, as most keys of documents are no item's.
        self.bitmaps = np.zeros((self.tables, 1 << _BITMAP - 3), np.uint8)
        for bitmap, own in zip(self.bitmaps, self.keys):
            begin = own >> np.uint64(64 - _BITMAP)
            np.bitwise_or.at(bitmap, begin >> np.uint64(3), np.uint8(1) << (begin & np.uint64(7)).astype(np.uint8))

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct (place where the item would begin, item) of all windows that share a key with an item's."""
        starts = np.arange(0, len(words), self.step)
        found = [np.zeros((0, 2), np.int64)]
        for keys, own, order, bitmap in zip(walk_keys(words, starts, self.size, self.tables), self.keys, self.order, self.bitmaps):
            begin = keys >> np.uint64(64 - _BITMAP)
            near = np.flatnonzero(bitmap[begin >> np.uint64(3)] >> (begin & np.uint64(7)).astype(np.uint8) & np.uint8(1))
            low, high = (np.searchsorted(own, keys[near], side) for side in ("left", "right"))
            count = high - low
            hit = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            found.append(np.stack([np.repeat(starts[near], count) - self.shifts[hit], self.owner[hit]], axis=1))
        found = np.unique(np.concatenate(found), axis=0)
        return found[self._plausible(words, found)]

    def _plausible(self, words: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Whether enough words of the item occur about the place at all, in any order."""
        out = np.zeros(len(found), bool)
        order = np.argsort(found[:, 1], kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(found[order, 1])) + 1):
            if len(own):
                item = np.sort(self.items[found[own[0], 1]][1])
                most = int(EDITS * len(item))
                region = words[np.clip(found[own, :1] + np.arange(-most, len(item) + most), 0, len(words) - 1)]
                near = np.minimum(np.searchsorted(item, region), len(item) - 1)
                out[own] = (item[near] == region).sum(axis=1) >= len(item) - most
        return out


@dataclass
class ShortItems:
    """The items of one number of words below ``SHORTEST``, which only an exact copy can match."""

    size: int
    items: list[tuple[int, np.ndarray]]

    def __post_init__(self) -> None:
        runs = np.concatenate([shingles(words, self.size) for _, words in self.items])
        self.order = np.argsort(runs, kind="stable")
        self.runs = runs[self.order]

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """(place where the item begins, item) of every copy."""
        if len(words) < self.size:
            return np.zeros((0, 2), np.int64)
        found = shingles(words, self.size)
        low, high = (np.searchsorted(self.runs, found, side) for side in ("left", "right"))
        count = high - low
        hit = self.order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        return np.stack([np.repeat(np.arange(len(found)), count), hit], axis=1)


def item_classes(items: list[tuple[int, np.ndarray]]) -> list[ItemClass | ShortItems]:
    """Items by window size; a longer item than ``LONGEST`` words counts as its overlapping passages."""
    classes: dict[int, list[tuple[int, np.ndarray]]] = {}
    short: dict[int, list[tuple[int, np.ndarray]]] = {}
    for name, words in items:
        cuts = [(0, len(words))] if len(words) <= LONGEST else [(a, a + LONGEST) for a in [*range(0, len(words) - LONGEST, LONGEST // 2), len(words) - LONGEST]]
        for a, b in cuts:
            if b - a >= SHORTEST:
                classes.setdefault(1 << (b - a).bit_length() - 1, []).append((name, words[a:b]))
            elif b > a:
                short.setdefault(b - a, []).append((name, words[a:b]))
    return [*(ShortItems(size, own) for size, own in sorted(short.items())), *(ItemClass(size, own) for size, own in sorted(classes.items()))]


def matches(words: np.ndarray, first: np.ndarray, classes: list[ItemClass | ShortItems]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each (row, item) within the allowed edits, the fewest edits and the word of the row near which it begins."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for group in classes:
        found = group.candidates(words)
        middle = np.clip(found[:, 0] + group.size // 2, 0, len(words) - 1)
        rows = np.searchsorted(first, middle, "right") - 1
        for (start, which), row in zip(found.tolist(), rows.tolist()):
            name, item = group.items[which]
            if best.get((row, name), (1, 0))[0] == 0:
                continue
            a, b = int(first[row]), int(first[row + 1])
            most = int(EDITS * len(item)) if len(item) >= SHORTEST else 0
            if a <= start and start + len(item) <= b and np.array_equal(words[start : start + len(item)], item):
                edits = 0
            else:
                region = words[max(a, start - most) : min(b, start + len(item) + most)]
                edits = edits_within(item, region)
            if edits <= most:
                best[row, name] = min(best.get((row, name), (edits, max(0, start - a))), (edits, max(0, start - a)))
    return best


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits and start of every benchmark item that a document holds within a quarter of its words.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; more columns are ignored. Null and
    empty texts hold nothing. Items of fewer than eight words must occur word for word, and of items over 64
    words, every passage of that length counts. The benchmark is read in runs of
    ``ITEMS_AT_ONCE`` items, each of which is held against all documents.
    """

    def search(items: list[tuple[int, np.ndarray]]) -> DataFrame:
        made: list[list[ItemClass]] = []

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text", 2 << 20):
                made or made.append(item_classes(items))
                words, first = word_hashes(batch.column("text"))
                found = matches(words, first, made[0]) if len(words) else {}
                rows, names = [r for r, _ in found], [i for _, i in found]
                edits, starts = [e for e, _ in found.values()], [s for _, s in found.values()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.int64()), pa.array(edits, pa.int32()), pa.array(starts, pa.int64())], names=["doc_id", "item_id", "edits", "start"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, item_id long, edits int, start long")

    return reduce(DataFrame.unionAll, map(search, item_runs(benchmark)))


def item_runs(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The ids and word hashes of the items, ``ITEMS_AT_ONCE`` at a time; one empty run if there are none."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    rows = list(islice(items, ITEMS_AT_ONCE))
    while True:
        words, first = word_hashes(pa.array([r.text for r in rows], pa.string()))
        yield [(r.item_id, words[a:b]) for r, a, b in zip(rows, first, first[1:])]
        rows = list(islice(items, ITEMS_AT_ONCE))
        if not rows:
            return


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item, by the rule of ``find_items``.

    Items of fewer than eight words, such as "yes", say nothing about where a text is from and reject none.
    """
    for items in item_runs(benchmark):
        made: list[list[ItemClass]] = []

        def clean(batches: Iterator[pa.RecordBatch], items=items, made=made) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text", 2 << 20):
                made or made.append(item_classes([i for i in items if len(i[1]) >= SHORTEST]))
                words, first = word_hashes(batch.column("text"))
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in matches(words, first, made[0])] if len(words) else []] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in every document of the corpus."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
