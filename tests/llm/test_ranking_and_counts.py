"""Fill-in-middle, ranked search and token counts against plain versions, with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobledger.llm import fill_in_middle, ranked_search, token_counts
from jobledger.llm.tables import vocabulary

RANDOM = random.Random(7)
ODD = ["Hello, World! don't stop", None, "", " ", "x", "é日本\U0001f600 한국어　", "a <P> mark", "line\n\nbreak\t<M", "word " * 3000, "<|endoftext|> <s> </s> <0x41>", "\x00\x01"]


def test_texts_are_rearranged_and_restored(spark):
    texts = [*ODD, *("".join(RANDOM.choices("ab é<PSM>\n", k=RANDOM.randrange(60))) for _ in range(300))]
    rows = [*((i, t, "x", 5) for i, t in enumerate(texts)), (None, "no id", "x", 5), (0, texts[0], "x", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    moved = fill_in_middle.rearrange_documents(documents)
    found = moved.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = Counter()
    for r in found:
        text = ("no id" if r.doc_id is None else texts[r.doc_id]) or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(text), *expected, text)
        forms[r.form] += 1
    assert min(forms["plain"], forms["spm"], forms["psm"]) > 10
    assert fill_in_middle.rearrange_documents(documents.limit(0)).count() == 0


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _plain_search(documents: list, items: list, best: int) -> list[tuple]:
    bags = [(i, c) for i, c in ((i, Counter(_terms(t))) for i, t in documents) if c]
    n_docs, n_terms = len(bags), sum(c.total() for _, c in bags)
    df = Counter(t for _, c in bags for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t, times in Counter(_terms(text)).items() if bag[t])
            scored += [(-score, -1 if doc is None else doc, doc)] if score > 0 else []
        out += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scored, key=lambda s: s[:2])[:best], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("scored_at_once", [50, ranked_search.SCORED_AT_ONCE])
def test_search_equals_brute_force(spark, monkeypatch, scored_at_once):
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", scored_at_once)
    words = [*"abcdefghij", "été", "Zwölf", "x1", "the", "日本"]
    texts = [" ".join(RANDOM.choices(words, k=RANDOM.randrange(1, 9))) for _ in range(150)]
    # A large class of copies, texts with the same bag in another order, and texts that differ in other words only.
    texts += ["a b the rest"] * 60 + ["the b a rest", "b, a; THE other", *ODD]
    documents = [*enumerate(texts), (None, "a b"), (3, texts[3])]
    items = [(0, "a b"), (1, "The the x1 ZWÖLF Été."), (2, None), (3, "..."), (4, "unheard"), (0, "日本 c c c"), (None, "j i h")]
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, item_id string, score int").repartition(5)
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    found = ranked_search.search(docs, table, 7)
    assert sorted(map(tuple, found.collect()), key=repr) == _plain_search(documents, items, 7)
    assert ranked_search.search(docs.limit(0), table).count() == ranked_search.search(docs, table.limit(0)).count() == 0


def test_search_in_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 8)
    documents = [(i, f"w{i % 7} w{i % 5} common") for i in range(40)]
    items = [(i, f"w{i} common") for i in range(9)]
    found = ranked_search.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect()), key=repr) == _plain_search(documents, items, 5)


def _library(texts: list) -> list[int]:
    from sentencepiece import SentencePieceProcessor

    return [len(ids) for ids in SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model")).encode([t or "" for t in texts])]


def test_token_counts_equal_the_library():
    spaces = [f"{' ' * a}x{' ' * b}" for a in (1, 2, 15, 16, 17, 31, 33, 50) for b in (0, 1, 14, 16, 100)]
    letters = "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=5000))
    mixed = ["".join(RANDOM.choices("  aeintorshl\n,.é(){}=_-0▁", k=RANDOM.randrange(1, 50))) for _ in range(3000)]
    texts = [*ODD, *spaces, letters, "ab" * 500, "=" * 300, " " * 200_000, "▁▁a▁ b", *mixed]
    assert token_counts.counter(vocabulary("piece_bpe_32k.model")).count(pa.array(texts)).tolist() == _library(texts)


def test_counts_keep_their_rows(spark):
    rows = [*((i, t, "x") for i, t in enumerate(ODD)), (None, "no id", "x"), (0, ODD[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(documents, vocabulary("piece_bpe_32k.model"), limit=2999).collect()
    expected = [(i, len((t or "").encode()), n, n > 2999) for (i, t, _), n in zip(rows, _library([t for _, t, _ in rows]))]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert np.any([r.over_limit for r in found])
    assert token_counts.count_tokens(documents.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0
