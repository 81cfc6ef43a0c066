"""Log-likelihood of whole documents under a gated recurrent language model that the corpus itself trains.

Spark counts every word of the training texts. The most frequent ones are the symbols of the recurrent model;
any other word is the symbol "other" followed by a draw from the counts of such words, so each text has a
probability. The output layer is factored: first a class of symbols, then a symbol of the class.

Texts run through the model in parallel lanes. A lane is read in windows; the state goes from each window to
the next and starts anew with each text, while gradients stop at the window's start. Every training text is
learned from once: partitions train copies of the model, whose average starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.repeated_passages import text_keys
from jobledger.llm.tables import table, written
from jobledger.llm.words import BATCH_BYTES, pieces, rows_of, word_hashes

STATE = 16
CLASSES = 32
MEMBERS = 64
SYMBOLS = CLASSES * MEMBERS
END, OTHER = 0, 1
END_WORD = np.uint64(0x5EED_0E4D)
LANES = 256
WINDOW = 32
LONGEST_RUN = 1024
RATE = 7e-3
ROUNDS = 2
FIRST_SHARE = 8
#: Words with at least this share of all training tokens are looked up in a table that every task holds;
#: there can be no more than 1 / COMMON of them.
COMMON = 5e-7
BLOCK = 8192
Weights = dict[str, np.ndarray]


def first_weights(counts: np.ndarray) -> Weights:
    """Weights that give each symbol its share of ``counts`` in any state."""
    random = np.random.default_rng(11)
    near = lambda *shape: random.normal(0, 0.08, shape).astype(np.float32)
    share = np.zeros(SYMBOLS)
    share[: len(counts)] = counts + 1e-3
    share = share.reshape(CLASSES, MEMBERS) + 1e-9
    whole = share.sum(axis=1)
    return {
        "inputs": near(SYMBOLS, 3 * STATE), "turns": near(STATE, 3 * STATE),
        "classes": near(STATE, CLASSES) * 0.1, "class_bias": np.log(whole / whole.sum()).astype(np.float32),
        "members": near(CLASSES, STATE, MEMBERS) * 0.1, "member_bias": np.log(share / whole[:, None]).astype(np.float32),
    }


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x) @ np.ones((x.shape[1], 1), np.float32))
    return x


def run_window(w: Weights, before: np.ndarray, now: np.ndarray, goes_on: np.ndarray, state: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray, Weights | None]:
    """Log-probability of each symbol ``now`` (step by lane), the last state, and the gradient of their sum.

    ``before`` has the symbols read, ``goes_on`` is 0 where a text begins; symbols of -1 are no part of a text.
    """
    steps, lanes = now.shape
    size = STATE
    gates = w["inputs"][before]
    states = np.empty((steps + 1, lanes, size), np.float32)
    kept = np.empty((steps, 4, lanes, size), np.float32)
    states[0] = state
    for t in range(steps):
        h = states[t] * goes_on[t][:, None]
        turn = h @ w["turns"]
        zr = gates[t, :, : 2 * size] + turn[:, : 2 * size]
        np.exp(np.negative(zr, out=zr), out=zr)
        zr += 1
        np.reciprocal(zr, out=zr)
        z, r = zr[:, :size], zr[:, size:]
        n = np.tanh(gates[t, :, 2 * size :] + r * turn[:, 2 * size :])
        states[t + 1] = n + z * (h - n)
        if learn:
            kept[t] = z, r, n, turn[:, 2 * size :]
    real = now.ravel() >= 0
    flat, target = states[1:].reshape(-1, size)[real], now.ravel()[real]
    group, member = target // MEMBERS, target % MEMBERS
    line = np.arange(len(target))
    by_class = _log_softmax(flat @ w["classes"] + w["class_bias"])
    found = by_class[line, group]
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
    if learn:
        slope = np.exp(by_class)
        slope[line, group] -= 1
        grad = {"classes": flat.T @ slope, "class_bias": slope.sum(axis=0), "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
        down = slope @ w["classes"].T
    for c in range(CLASSES):
        own = order[cuts[c] : cuts[c + 1]]
        if len(own):
            within = _log_softmax(flat[own] @ w["members"][c] + w["member_bias"][c])
            at = np.arange(len(own))
            found[own] += within[at, member[own]]
            if learn:
                slope = np.exp(within)
                slope[at, member[own]] -= 1
                grad["members"][c], grad["member_bias"][c] = flat[own].T @ slope, slope.sum(axis=0)
                down[own] += slope @ w["members"][c].T
    logs = np.zeros(now.size, np.float32)
    logs[real] = found
    if not learn:
        return logs.reshape(now.shape), states[-1], None
    above = np.zeros((steps * lanes, size), np.float32)
    above[real] = down
    above = above.reshape(steps, lanes, size)
    into, back, grad["turns"] = np.empty_like(gates), np.zeros((lanes, size), np.float32), np.zeros_like(w["turns"])
    for t in range(steps - 1, -1, -1):
        z, r, n, turn = kept[t]
        h = states[t] * goes_on[t][:, None]
        back = back + above[t]
        dn = back * (1 - z) * (1 - n * n)
        dz, dr = back * (h - n) * z * (1 - z), dn * turn * r * (1 - r)
        into[t] = np.concatenate([dz, dr, dn], axis=1)
        turned = np.concatenate([dz, dr, dn * r], axis=1)
        grad["turns"] += h.T @ turned
        back = (back * z + turned @ w["turns"].T) * goes_on[t][:, None]
    grad["inputs"] = np.zeros_like(w["inputs"])
    order = np.argsort(before.ravel(), kind="stable")
    read = before.ravel()[order]
    new = np.flatnonzero(np.diff(read, prepend=-1))
    grad["inputs"][read[new]] = np.add.reduceat(into.reshape(-1, 3 * size)[order], new, axis=0)
    return logs.reshape(now.shape), states[-1], grad


def lanes_of(first: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A lane and a place in it for each text of a run of symbols, and the steps that all lanes take."""
    sizes = np.diff(first)
    lanes = int(np.clip(first[-1] // max(1, sizes.max()), 1, most))
    free = np.zeros(lanes, np.int64)
    lane, place = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        lane[i] = j = int(free.argmin())
        place[i] = free[j]
        free[j] += sizes[i]
    return lane, place, int(free.max())


def in_windows(w: Weights, symbols: np.ndarray, first: np.ndarray, lanes: int, learner: Learner | None = None) -> np.ndarray:
    """Log-probability of each text (a run of symbols from ``first`` on); with a learner, learn from each window."""
    lane, place, steps = lanes_of(first, lanes)
    count = int(lane.max()) + 1
    steps = -(-steps // WINDOW) * WINDOW
    now = np.full((steps, count), -1, np.int32)
    row, sizes = rows_of(first), np.diff(first)
    step = np.arange(len(symbols)) - np.repeat(first[:-1] - place, sizes)
    now[step, lane[row]] = symbols
    goes_on = np.ones((steps, count), np.float32)
    goes_on[place, lane] = 0
    before = np.roll(np.maximum(now, 0), 1, axis=0) * goes_on.astype(np.int32)
    logs, state = np.empty((steps, count), np.float32), np.zeros((count, STATE), np.float32)
    for a in range(0, steps, WINDOW):
        b = a + WINDOW
        logs[a:b], state, grad = run_window(w, before[a:b], now[a:b], goes_on[a:b], state, learner is not None)
        if grad is not None:
            learner.step(w, grad, max(1, int((now[a:b] >= 0).sum())))
    return np.bincount(row, logs[step, lane[row]], len(sizes))


def shorter_runs(first: np.ndarray, most: int = LONGEST_RUN) -> np.ndarray:
    """Cut runs of more than ``most`` symbols, so that a long text does not hold up the other lanes in training."""
    return np.unique(np.concatenate([first, *(np.arange(a, b, most) for a, b in zip(first, first[1:]) if b - a > most)]))


class Learner:
    """Adam on the mean gradient of a window, cut to a norm of one."""

    def __init__(self, w: Weights):
        self.mean = {k: np.zeros_like(x) for k, x in w.items()}
        self.square = {k: np.zeros_like(x) for k, x in w.items()}
        self.steps = 0

    def step(self, w: Weights, grad: Weights, tokens: int) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values())) / tokens
        scale = np.float32(1 / tokens / max(1.0, norm))
        rate = np.float32(RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
        for k, g in grad.items():
            g *= scale
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.01) * (g * g - self.square[k])
            w[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-6))


@dataclass
class Vocabulary:
    """The common words, ascending by hash, with their training counts and symbols, and totals of the rest."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and the training count of each word; a word that is not common has count -1."""
        if not len(self.words):
            return np.full(len(words), OTHER), np.full(len(words), -1)
        near = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[near] == words
        return np.where(known, self.symbols[near], OTHER), np.where(known, self.counts[near], -1)


def with_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row followed by its end, and their number before each row."""
    words, first = word_hashes(column)
    return np.insert(words, first[1:], END_WORD), first + np.arange(len(first))


def word_counts(training: DataFrame) -> DataFrame:
    """word (a hash) and c for every word of ``training`` (text), ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 * BATCH_BYTES):
            words, c = np.unique(with_ends(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(c)], names=["word", "c"])

    return training.mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    n, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("c") >= max(1.0, COMMON * n)).toArrow()
    words, c = common.column("word").to_numpy().view(np.uint64), common.column("c").to_numpy()
    order = np.lexsort((words, -c))
    order = np.concatenate([order[words[order] == END_WORD], order[words[order] != END_WORD]])
    symbols = np.full(len(words), OTHER)
    chosen = order[: SYMBOLS - 1]
    symbols[chosen] = np.where(np.arange(len(chosen)) > 0, np.arange(len(chosen)) + 1, END)
    order = np.argsort(words)
    return Vocabulary(words[order], c[order], symbols[order], n, distinct, n - int(c[chosen].sum()), distinct - len(chosen))


def trained(training: DataFrame, vocabulary: Vocabulary) -> Weights:
    """The model after every row of ``training`` (text) has been learned from once."""
    known = vocabulary.symbols != OTHER
    counts = np.zeros(SYMBOLS)
    counts[vocabulary.symbols[known]] = vocabulary.counts[known]
    counts[OTHER] = vocabulary.other_tokens
    weights = first_weights(counts)
    names, shapes = list(weights), [x.shape for x in weights.values()]
    sizes = np.cumsum([x.size for x in weights.values()])
    for turn in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], start: Weights = weights) -> Iterator[pa.RecordBatch]:
            w, tokens = {k: x.copy() for k, x in start.items()}, 0
            learner = Learner(w)
            for batch in pieces(batches, "text", BATCH_BYTES // 4):
                words, first = with_ends(batch.column("text"))
                in_windows(w, vocabulary.look_up(words)[0], shorter_runs(first), LANES, learner)
                tokens += len(words)
            if tokens:
                flat = np.concatenate([x.ravel() for x in w.values()]).astype(np.float64) * tokens
                rows = [flat[a : a + BLOCK].tobytes() for a in range(0, len(flat), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows), pa.array([tokens] * len(rows), pa.int64())], names=["block", "sums", "tokens"])

        def average(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float64) for x in group.column("sums"))
            return pa.table([group.column("block").slice(0, 1), pa.array([(total / sum(group.column("tokens").to_pylist())).astype(np.float32).tobytes()])], names=["block", "mean"])

        early = F.pmod(F.xxhash64("text"), F.lit(FIRST_SHARE)) == 0
        share = training.where(F.coalesce(early if turn == 0 else ~early, F.lit(False)))
        means = share.mapInArrow(learn, "block int, sums binary, tokens long").groupBy("block").applyInArrow(average, "block int, mean binary").collect()
        if means:
            flat = np.concatenate([np.frombuffer(r.mean, np.float32) for r in sorted(means, key=lambda r: r.block)])
            weights = {k: x.reshape(s).copy() for k, x, s in zip(names, np.split(flat, sizes[:-1]), shapes)}
    return weights


def score_documents(documents: DataFrame, held_out=lambda doc_id: F.lit(False)) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text; more columns are ignored) with its log10 probabilities.

    base_score is that of a smoothed count of single words, ``score`` that of the recurrent model. Texts for
    which ``held_out`` is true are scored but not learned from. Null and empty texts are an end alone.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    training = rows.where("not held_out").select("text")
    counts = written(word_counts(training))
    vocabulary = vocabulary_of(counts)
    weights = trained(training, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 * BATCH_BYTES):
            words, first = with_ends(batch.column("text"))
            symbols, c = vocabulary.look_up(words)
            row, n = rows_of(first), batch.num_rows
            total = lambda x: np.bincount(row, x, n)
            logs = np.log10(np.maximum(c, 0) + 1.0)
            model = in_windows(weights, symbols, first, 2 * LANES) / np.log(10)
            keys = text_keys(words, first)
            # Words that are not common are counted later, once for all copies of a text in the batch.
            once = np.zeros(n, bool)
            once[np.unique(keys, return_index=True)[1]] = True
            left = (c < 0) & once[row]
            ends = 8 * np.concatenate([[0], np.cumsum(left)])[first]
            rare = pa.Array.from_buffers(pa.large_binary(), n, [pa.array(once).buffers()[1], pa.py_buffer(ends), pa.py_buffer(words[left].tobytes())])
            columns = [keys, np.diff(first), total(c > 0).astype(np.int64), total(logs), total((symbols == OTHER) * logs) + model, total(symbols == OTHER)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns), rare.cast(pa.binary())], names=["doc_id", "held_out", "text_key", "n_tokens", "known", "base", "model", "others", "rare"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(iter([batch]), "rare"):
                size = pc.fill_null(pc.binary_length(part.column("rare")), 0).to_numpy() // 8
                words = np.frombuffer(b"".join(part.column("rare").drop_null().to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.repeat(part.column("text_key").to_numpy(), size))], names=["word", "text_key"])

    scored = written(rows.mapInArrow(score, "doc_id long, held_out boolean, text_key long, n_tokens long, known long, base double, model double, others double, rare binary"))
    once = scored.where("rare is not null").select("text_key", "rare")
    seen = once.mapInArrow(unpacked, "word long, text_key long").join(counts, "word").select("text_key", F.lit(1).alias("known"), F.log10(F.col("c") + 1).alias("logs"), F.lit(0).alias("times"))
    counted = seen.unionAll(once.select("text_key", F.lit(0), F.lit(0.0), F.lit(1))).groupBy("text_key")
    sums = counted.agg((F.sum("known") / F.sum("times")).alias("more_known"), (F.sum("logs") / F.sum("times")).alias("more"))
    base, other = (float(np.log10(n + v + 1)) for n, v in ((vocabulary.tokens, vocabulary.distinct), (vocabulary.other_tokens, vocabulary.other_distinct)))
    return scored.join(sums, "text_key").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.round("more_known").cast("long")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more") - F.col("n_tokens") * base).alias("base_score"), (F.col("model") + F.col("more") - F.col("others") * other).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document of the corpus, learned from six sevenths of them."""
    seventh = lambda doc_id: F.crc32(doc_id.cast("string")) % 7 == 2
    return score_documents(table(spark, folder, "documents"), seventh)
