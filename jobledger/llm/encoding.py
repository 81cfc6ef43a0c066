"""Token ids of whole texts with a vocabulary file of the tokenizers library.

Neither kind of vocabulary used here joins anything across the start of a white-space run, or between an
ASCII letter and ASCII punctuation other than an apostrophe. A text is cut there into pieces that can be
encoded alone; each distinct piece of a batch is encoded once and most are remembered (under a 64-bit
hash, in some 30 bytes each), which is several times faster than encoding every text. A piece of letters alone is one unit of the vocabulary's merge
model and goes straight to it. Texts with white space beyond ASCII, where the rule has exceptions, and
texts that hold an added token of the vocabulary, such as <|endoftext|>, are encoded in one piece.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobledger.llm.words import EXACT_CODES, span_hashes, text_bytes

REMEMBERED = 2_000_000
_ODD_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200f}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}]"


def _turns() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte (letter, mark, white space, other), and whether a piece ends between two kinds."""
    letter, mark, space, other = range(4)
    kinds = np.full(256, other, np.uint8)
    for i in range(128):
        c = chr(i)
        kinds[i] = letter if c.isalpha() else space if c in "\t\n\v\f\r " else other if c == "'" else mark
    ends = np.zeros(16, bool)
    for before, after in ((letter, mark), (mark, letter), (letter, space), (mark, space), (other, space)):
        ends[4 * before + after] = True
    return kinds, ends


_KINDS, _ENDS = _turns()


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()


@cache
def encoder(vocabulary: str) -> Encoder:
    """The process's encoder for a vocabulary file, with what it remembers from earlier tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Encodes string columns with one vocabulary file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        added = (re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = "|".join([_ODD_SPACE, *(f"(?i:{t})" for t in added)])
        self.merge = self.tokenizer.model.tokenize
        self.lower = self.tokenizer.normalizer is not None
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def _cuts(self, column: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        kinds = _KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _ENDS[4 * kinds[:-1] + kinds[1:]]
        odd = pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(odd):
            cut[at[i] : at[i + 1]] = False
        cut[at] = True
        return np.flatnonzero(cut)

    def _letters(self, word: str) -> list[int] | None:
        """Ids of a piece of letters, after at most one space; None for other pieces."""
        text = word[1:] if word[:1] == " " else word
        if not text.isalpha() or max(text) > "\u024f":
            return None
        if self.lower:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text)
            text = "".join(c.lower() for c in text) if not text.isascii() else text.lower()
        else:
            text = word
        if text.isascii():
            text = text.replace(" ", _BYTE_LETTERS[32])
        else:
            text = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [t.id for t in self.merge(text)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and the number of ids before each row."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        cuts = self._cuts(column, data, at)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        begin, count, flat = self._found(pieces.dictionary)
        which = pieces.indices.to_numpy()
        begin, count = begin[which], count[which]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(cuts, at)]

    def _found(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each distinct piece begin, how many they are, and the ids."""
        data, at = text_bytes(words)
        hashes = span_hashes(data, at[:-1], at[1:], EXACT_CODES)
        near = np.searchsorted(self.hashes, hashes)
        near[near == len(self.hashes)] = 0
        old = self.hashes[near] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        slots = np.where(old, self.slots[near], 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)
        new = np.flatnonzero(~old)
        texts = words.take(pa.array(new)).to_pylist()
        found = [self._letters(w) for w in texts]
        rest = [i for i, x in enumerate(found) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        slots[new] = np.arange(len(new)) + len(self.first) - 1
        if len(self.hashes) < REMEMBERED:
            new = new[np.argsort(hashes[new])]
            place = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, place, hashes[new])
            self.slots = np.insert(self.slots, place, slots[new])
            self.ids, self.first = flat, first
        return first[slots], first[slots + 1] - first[slots], flat

    def encode_with_end(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with the id ``end`` after each row's own."""
        ids, first = self.encode(column)
        return np.insert(ids, first[1:], end), first + np.arange(len(first))
