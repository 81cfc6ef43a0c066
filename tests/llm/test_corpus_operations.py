"""Operations across texts and vectors against brute force, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobledger.llm import decontamination, jaccard_join, language_model, vector_search
from jobledger.llm.components import connected
from jobledger.llm.words import word_hashes

RANDOM = np.random.default_rng(3)
WORDS = np.array(["".join(RANDOM.choice(list("abcdeilnorst"), RANDOM.integers(2, 9))) for _ in range(2000)])


def made(n: int) -> list[str]:
    return RANDOM.choice(WORDS, n).tolist()


def edited(words: list[str], n: int) -> list[str]:
    words = list(words)
    for i in RANDOM.choice(len(words), n, replace=False):
        words[i] = "changed"
    return words


def test_top_products_equal_brute_force(spark):
    vectors = RANDOM.normal(0, 0.3, (300, 8)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(500, None, 0), (520, [1.0, None], 0), (540, [float("nan")] * 8, 0), (None, [1.0] * 8, 0), (560, [float("inf")] * 8, 0)]
    data = spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<float>, score int")
    found = vector_search.top_products(data, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.top_products(data.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_similar_groups_equal_brute_force(spark):
    texts = []
    for n in (3, 5, 7, 8, 9, 11, 12, 20, 40, 90, 200):
        base = made(n)
        texts += [base, base, *(edited(base, k) for k in range(1, min(n, 6))), base[:-1], base + made(1), base + made(n // 4), made(n)]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    rows += [(1000, None, "x"), (1001, " \n", "x"), (None, rows[0][1], "x")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_benchmark_items_are_found_with_edits(spark):
    items = [made(n) for n in (8, 12, 30, 60, 150)]
    docs = [made(50) + item + made(30) for item in items] + [made(20) + edited(items[2], 4) + made(9), made(200), items[1]]
    documents = spark.createDataFrame([*((i, " ".join(d), 1) for i, d in enumerate(docs)), (90, None, 1), (91, "", 1)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*((i, " ".join(d)) for i, d in enumerate(items)), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(documents, benchmark).collect()}
    assert found == {**{(i, i): 0 for i in range(5)}, (5, 2): 4, (7, 1): 0}
    assert {r.doc_id for r in decontamination.without_items(documents, benchmark).collect()} == {6, 90, 91}
    assert decontamination.find_items(documents, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    # Texts made up for the test.
    documents = spark.createDataFrame([(1, "so Two plus two is four."), (2, "two plus three is four."), (3, "plus"), (4, None), (5, "is")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "two plus two"), (2, "is"), (3, "is four. and more"), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.start) for r in decontamination.find_items(documents, benchmark).collect()}
    assert found == {(1, 1, 0, 1), (1, 2, 0, 4), (2, 2, 0, 3), (5, 2, 0, 0)}
    assert decontamination.without_items(documents, benchmark).count() == 5


def test_recall_of_edited_items():
    items = [made(int(n)) for n in RANDOM.integers(16, 60, 100)]
    words = lambda rows: word_hashes(pa.array([" ".join(r) for r in rows]))
    own, first = words(items)
    classes = decontamination.item_classes([(i, own[a:b]) for i, (a, b) in enumerate(zip(first, first[1:]))])
    held = decontamination.matches(*words([made(15) + edited(t, len(t) // 10) + made(15) for t in items]), classes)
    assert sum((i, i) in held for i in range(100)) >= 95 and all(a == b for a, b in held)


def test_gradient_of_the_recurrent_model():
    w = {k: x.astype(np.float64) for k, x in language_model.first_weights(np.ones(language_model.SYMBOLS)).items()}
    now = RANDOM.integers(0, 300, (6, 4))
    before, goes_on = np.roll(now, 1, axis=0), np.ones((6, 4))
    goes_on[0], goes_on[3, 1] = 0, 0
    state = np.zeros((4, language_model.STATE))
    _, _, grad = language_model.run_window(w, before, now, goes_on, state, learn=True)
    for name, place in (("turns", (1, 2)), ("inputs", (int(before[1, 0]), 5)), ("classes", (3, 0)), ("members", (0, 2, 7)), ("class_bias", (1,))):
        ends = []
        for step in (1e-2, -1e-2):
            moved = {k: x.copy() for k, x in w.items()}
            moved[name][place] += step
            ends.append(-language_model.run_window(moved, before, now, goes_on, state)[0].astype(float).sum())
        assert grad[name][place] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.05, abs=2e-3)


def test_likelihoods(spark):
    halves = WORDS[:40], WORDS[40:80]
    rows = [(i, " ".join(RANDOM.choice(halves[i % 2], 80)), 0) for i in range(400)] + [(900, None, 0), (None, "Never seen", 0)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int"), lambda d: d % 5 == 0).collect()
    counts: dict[str, int] = {}
    for i, t, _ in rows:
        if i is None or i % 5:
            for w in [*(t or "").lower().split(), "\n"]:
                counts[w] = counts.get(w, 0) + 1
    n, texts = sum(counts.values()), {i: [*(t or "").lower().split(), "\n"] for i, t, _ in rows}
    for r in found:
        base = sum(math.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(texts[r.doc_id]), sum(w in counts for w in texts[r.doc_id]), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in found if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
