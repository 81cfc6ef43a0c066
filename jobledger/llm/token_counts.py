"""Token counts of whole texts under a SentencePiece BPE vocabulary, merged in numpy for many words at once.

A text is cut wherever two neighbouring characters stand side by side in no piece of the vocabulary, since
no merge can cross such a place. The distinct parts of a batch lie end to end in one array. Every round finds
the lowest-ranked pair of each part, merges it in all parts at once and lets finished parts go; what is left
of a part are its tokens.

This holds for vocabularies that take text as it is, mark each space and the start of a text with one sign,
and write unknown characters as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table, vocabulary
from jobledger.llm.words import pieces, span_hashes, text_bytes

LIMIT = 4096
BATCH_BYTES = 4 << 20
SPACE = "▁"
_NEVER = np.iinfo(np.int32).max


@cache
def counter(model_file: str) -> PieceCounter:
    """The process's counter for a vocabulary file."""
    return PieceCounter(model_file)


class PieceCounter:
    """Counts the tokens of string columns under one vocabulary file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        names = [model.id_to_piece(i) for i in ids]
        number = {name: k for k, name in enumerate(names)}
        scores = np.array([model.get_score(i) for i in ids])
        rank = (np.unique(-scores, return_inverse=True)[1]).astype(np.int32)

        # The piece of each single character, -1 for characters that the vocabulary lacks.
        self.symbol = np.full(0x110000, -1, np.int32)
        for name, k in number.items():
            if len(name) == 1:
                self.symbol[ord(name)] = k
        self.space = number[SPACE]
        self.symbol[ord(" ")] = self.space

        # Characters that stand side by side in some piece.
        near = {(name[i], name[i + 1]) for name in names for i in range(len(name) - 1)}
        place = {c: i for i, c in enumerate(sorted({c for pair in near for c in pair}), 1)}
        self.kind = np.zeros(len(names) + 1, np.int32)
        for c, i in place.items():
            self.kind[number[c]] = i
        self.joins = np.zeros((len(place) + 1, len(place) + 1), bool)
        for a, b in near:
            self.joins[place[a], place[b]] = True

        # Every pair of pieces that forms a piece, by left * width + right.
        splits = [(number[name[:i]], number[name[i:]], k) for k, name in enumerate(names) for i in range(1, len(name)) if name[:i] in number and name[i:] in number]
        left, right, whole = np.array(sorted(splits), np.int64).T
        self.width = len(names) + 1
        self.pairs = left * self.width + right
        self.merged = whole.astype(np.int32)
        self.rank = rank[whole]
        # Pieces that can go on at once to a piece of the same or a better rank: only the first such pair of a
        # part is merged in a round, as it may change what its next one meets.
        self.eager = np.zeros(len(names), bool)
        for part in (left, right):
            self.eager[part[(rank[part] >= rank[whole]) & (self.kind[part] == 0)]] = True

        self.codes = np.random.default_rng(32_000).integers(1, 1 << 63, len(names) + 1, dtype=np.uint64)
        self.run = self._space_run(names, rank)

    def _space_run(self, names: list[str], rank: np.ndarray) -> int | None:
        """The length at which runs of spaces fall apart, or None if the vocabulary has no such length.

        It has one if spaces merge last, from the left, and the longest piece of spaces forms before any that
        follow it.
        """
        spaces = [k for k, name in enumerate(names) if len(name) > 1 and not name.strip(SPACE)]
        if not spaces or (rank[spaces] < rank.max()).any() or any(SPACE * 2 in n and n.strip(SPACE) for n in names):
            return None
        longest = max(len(names[k]) for k in spaces)
        size = np.arange(1, 2 * longest + 1)
        left = self.surviving(np.full(size.sum(), self.space, np.int32), size)
        return longest if (left[longest:] == 1 + left[:longest]).all() else None

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of every row; null and empty texts have none."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(len(column), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
        rows = np.flatnonzero(np.diff(begins))
        symbols = np.insert(self.symbol[points], begins[rows], self.space)
        sizes = np.insert(1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF), begins[rows], 1)
        # Each text that is not empty has become one symbol longer.
        starts = begins[rows] + np.arange(len(rows))

        kinds = self.kind[symbols]
        cut = np.ones(len(symbols) + 1, bool)
        cut[1:-1] = ~self.joins[kinds[:-1], kinds[1:]]
        cut[starts] = True
        self._cut_runs(symbols, cut)
        first = np.flatnonzero(cut)
        tokens = np.ones(len(first) - 1, np.int64)
        single = np.diff(first) == 1
        alone = first[:-1][single]
        tokens[single] = np.where(symbols[alone] < 0, sizes[alone], 1)
        tokens[~single] = self._parts(symbols, first[:-1][~single], first[1:][~single])
        before = np.concatenate([[0], np.cumsum(tokens)])
        out = np.zeros(len(column), np.int64)
        out[rows] = np.diff(before[np.searchsorted(first, np.append(starts, len(symbols)))])
        return out

    def _cut_runs(self, symbols: np.ndarray, cut: np.ndarray) -> None:
        """Cut runs of spaces after each longest piece if more spaces follow."""
        if not self.run:
            return
        space = np.flatnonzero(symbols == self.space)
        head = np.concatenate([[True], (np.diff(space) > 1) | cut[space[1:]]]) if len(space) else np.zeros(0, bool)
        heads = np.flatnonzero(head)
        offset = np.arange(len(space)) - np.repeat(heads, np.diff(np.append(heads, len(space))))
        cut[space[(offset > 0) & (offset % self.run == 0)]] = True

    def _parts(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of the parts from ``start`` to ``end``; equal parts are merged once."""
        if not len(start):
            return np.zeros(0, np.int64)
        _, some, which = np.unique(span_hashes(symbols, start, end, self.codes), return_index=True, return_inverse=True)
        begin, size = start[some], end[some] - start[some]
        first = np.cumsum(size) - size
        return self.surviving(symbols[np.repeat(begin - first, size) + np.arange(size.sum())], size)[which]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; pairs that form none have the rank _NEVER."""
        key = left.astype(np.int64) * self.width + right
        near = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[near] == key
        return np.where(found, self.rank[near], _NEVER), self.merged[near]

    def surviving(self, symbols: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Symbols left in each part once no pair can be merged; the parts lie end to end, none is empty."""
        out = np.empty(len(size), np.int64)
        part = np.arange(len(size))
        rank, piece = self._pair(symbols, np.append(symbols[1:], 0))
        rank[np.cumsum(size) - 1] = _NEVER
        while len(part):
            first = np.cumsum(size) - size
            best = np.minimum.reduceat(rank, first)
            more = best != _NEVER
            if not more.all():
                out[part[~more]] = size[~more]
                stay = np.repeat(more, size)
                symbols, rank, piece = symbols[stay], rank[stay], piece[stay]
                part, size, best = part[more], size[more], best[more]
                if not len(part):
                    break
            row = np.repeat(np.arange(len(part)), size)
            hit = np.flatnonzero(rank == best[row])
            # Of pairs that overlap, every second one counts, from the left.
            head = np.diff(hit, prepend=-2) != 1
            heads = np.flatnonzero(head)
            even = (np.arange(len(hit)) - np.repeat(heads, np.diff(np.append(heads, len(hit))))) % 2 == 0
            foremost = np.diff(row[hit], prepend=-1) != 0
            hit = hit[foremost | (even & ~self.eager[piece[hit]])]
            symbols[hit] = piece[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            size = size - np.bincount(row[hit], minlength=len(part))
            at = hit - np.arange(len(hit))
            symbols, rank, piece = symbols[keep], rank[keep], piece[keep]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(size) - 1] = True
            # Only pairs beside a merged symbol are new.
            beside = np.zeros(len(symbols), bool)
            beside[at], beside[np.maximum(at - 1, 0)] = True, True
            new = np.flatnonzero(beside)
            new_rank, new_piece = self._pair(symbols[new], symbols[np.minimum(new + 1, len(symbols) - 1)])
            rank[new], piece[new] = np.where(ends[new], _NEVER, new_rank), new_piece
        return out


def count_tokens(documents: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row of ``documents`` (doc_id, text).

    More columns are ignored, also those named like a result. Null and empty texts have no bytes and no
    tokens. Rows that repeat an id are counted one by one. No begin, end or other special tokens are added,
    and their names inside a text are plain text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            text = batch.column("text")
            tokens = counter(model_file).count(text)
            size = np.diff(text_bytes(text)[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(tokens), pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document of the corpus."""
    return count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
