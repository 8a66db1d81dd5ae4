"""Toxicity of whole texts, scored by a small recurrent network over a window from every word.

Each word enters the network as two numbers: how much more often the word
itself, and the most telling of its character n-grams, occur in toxic than in
other training texts.  A gated recurrent layer reads a window of words in both
directions, attention pools its states, and a logistic unit scores the window.
A text's score is that of its worst window.  The network is trained here with
numpy; the word and character evidence that it reads comes from one half of
the training texts, the windows that it learns from from the other half, so
that it learns how far to trust evidence from texts it hasn't seen.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.inputs import table
from enrichkit.llm.word_bpe import Table

WINDOW = 32
HIDDEN, INPUTS = 8, 2
# Labelled texts that training takes at most; the driver holds them.
TRAINING_TEXTS = 4_000
# Texts that must hold a word or n-gram before it counts as evidence.
LEAST_TEXTS = 4
# Words scored at once; bounds the memory of a Python worker.
SLICE_WORDS = 100_000
# Windows read side by side; their states fit a processor's cache.
PART_WINDOWS = 3_000
PUNCTUATION = ".,;:!?()[]{}\"'`*_|<>-"


def n_grams(word: str) -> list[str]:
    """Beginnings of four to six characters, and all runs of five; runs may repeat."""
    marked = "^" + word
    return [marked[:n] for n in range(5, min(len(marked), 7) + 1)] + [word[i:i + 5] for i in range(len(word) - 4)]


def normal(word: str) -> str:
    return word.strip(PUNCTUATION).lower()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A bidirectional gated recurrent layer with attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"attend": scaled(2 * HIDDEN), "out": scaled(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            # Columns: update gate, reset gate, candidate.
            self.weights |= {f"{side}_in": scaled(INPUTS, 3 * HIDDEN), f"{side}_state": scaled(HIDDEN, 3 * HIDDEN),
                             f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, side: str, x: np.ndarray, kept: list | None = None) -> list[np.ndarray]:
        """States after each step; x is steps by windows by inputs."""
        given = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        state, states, h = np.zeros((x.shape[1], HIDDEN), np.float32), [], HIDDEN
        for step in given:
            past = state @ self.weights[f"{side}_state"]
            gates = sigmoid(step[:, :2 * h] + past[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(step[:, 2 * h:] + reset * past[:, 2 * h:])
            if kept is not None:
                kept.append((state, update, reset, candidate, past[:, 2 * h:]))
            state = candidate + update * (state - candidate)
            states.append(state)
        return states

    def _pool(self, ahead: list[np.ndarray], back: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        states = np.concatenate([np.stack(ahead), np.stack(back[::-1])], axis=2)
        pull = states @ self.weights["attend"]
        share = np.exp(pull - pull.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return states, share, pooled, sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each window is toxic; x is words by inputs, and a window starts at every word that has one."""
        count = len(x) - WINDOW + 1
        return np.concatenate([self._score_part(x[i:min(i + PART_WINDOWS, count) + WINDOW - 1])
                               for i in range(0, count, PART_WINDOWS)])

    def _score_part(self, x: np.ndarray) -> np.ndarray:
        h, count, half = HIDDEN, len(x) - WINDOW + 1, np.float32(0.5)
        # What attention pulls and what the output adds, for each step of each window.
        pull, adds = np.zeros((2, WINDOW, count), np.float32)
        # What the state gives to both gates and to the candidate; the steps work in place.
        past = np.empty((3 * h, count), np.float32)
        gates, update, reset, candidate = past[:2 * h], past[:h], past[h:2 * h], past[2 * h:]
        for side, steps, own in (("ahead", range(WINDOW), slice(h)), ("back", range(WINDOW - 1, -1, -1), slice(h, None))):
            # Windows share the inputs of their words, so that each word is weighted once.
            given = np.ascontiguousarray((x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]).T)
            # A sigmoid is (1 + tanh(x / 2)) / 2: halve the weights once rather than the gates at each step.
            given[:2 * h] *= half
            recurrent = np.ascontiguousarray(self.weights[f"{side}_state"].T) * half
            state = np.zeros((h, count), np.float32)
            for t in steps:
                np.matmul(recurrent, state, out=past)
                gates += given[:2 * h, t:t + count]
                np.tanh(gates, out=gates)
                gates += 1
                candidate *= reset
                candidate += given[2 * h:, t:t + count]
                np.tanh(candidate, out=candidate)
                update *= half
                state -= candidate
                state *= update
                state += candidate
                pull[t] += self.weights["attend"][own] @ state
                adds[t] += self.weights["out"][own] @ state
        share = np.exp(pull - pull.max(axis=0))
        return sigmoid((share * adds).sum(axis=0) / share.sum(axis=0) + self.weights["bias"])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy and its gradient, by backpropagation through time."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        states, share, pooled, p = self._pool(
            self._read("ahead", x, kept["ahead"]), self._read("back", x[::-1], kept["back"]))
        loss = -np.mean(np.log(np.where(y > 0, p, 1 - p) + 1e-7))
        slope = ((p - y) / len(y)).astype(np.float32)
        out = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * self.weights["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_pull = share * (to_share - (share * to_share).sum(axis=0))
        out["attend"] = np.einsum("tb,tbh->h", to_pull, states)
        to_states = share[:, :, None] * to_pooled + to_pull[:, :, None] * self.weights["attend"]
        for side, inputs, ahead in (("ahead", x, to_states[:, :, :HIDDEN]),
                                    ("back", x[::-1], to_states[::-1, :, HIDDEN:])):
            recurrent, later = self.weights[f"{side}_state"], np.zeros_like(ahead[0])
            sums = {k: np.zeros_like(self.weights[f"{side}_{k}"]) for k in ("in", "state", "bias")}
            for t in range(len(inputs) - 1, -1, -1):
                before, update, reset, candidate, past = kept[side][t]
                to_state = ahead[t] + later
                to_candidate = to_state * (1 - update) * (1 - candidate ** 2)
                to_update = to_state * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * past * reset * (1 - reset)
                to_given = np.concatenate([to_update, to_reset, to_candidate], axis=1)
                to_past = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                sums["in"] += inputs[t].T @ to_given
                sums["bias"] += to_given.sum(axis=0)
                sums["state"] += before.T @ to_past
                later = to_state * update + to_past @ recurrent.T
            out |= {f"{side}_{k}": v for k, v in sums.items()}
        return float(loss), out


class Model:
    """Word and character evidence with the network that reads it."""

    def __init__(self, words: dict[str, float], grams: dict[str, float], network: Network):
        self.words, self.grams, self.network = words, grams, network
        self.inputs = Table(self._inputs, 200_000)

    def __reduce__(self):
        return Model, (self.words, self.grams, self.network)

    def _inputs(self, word: str) -> bytes:
        word = normal(word)
        evidence = [self.grams[g] for g in n_grams(word) if g in self.grams]
        return array("f", (self.words.get(word, 0), max(evidence, default=0))).tobytes()

    def read(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of texts end to end, with the first start of a window in each text and the one after its last.

        A window starts at every word that has enough words after it; a shorter
        text is padded with zeros to one window.
        """
        parts = []
        for words in texts:
            x = np.frombuffer(b"".join(map(self.inputs.__getitem__, words)), np.float32).reshape(-1, INPUTS)
            parts.append(np.pad(x, ((0, WINDOW - len(x)), (0, 0))) if len(x) < WINDOW else x)
        ends = np.cumsum([*map(len, parts)])
        return np.concatenate(parts), np.concatenate([[0], ends[:-1]]), ends - WINDOW + 1

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text."""
        out, held, size = [], [], 0
        for i, text in enumerate(texts):
            held.append((text or "").split())
            size += max(len(held[-1]), WINDOW)
            if size >= SLICE_WORDS or i + 1 == len(texts):
                x, starts, ends = self.read(held)
                # Windows between an end and the next start reach into the next text.
                bounds = np.stack([starts, ends], axis=1).ravel()[:-1]
                out.append(np.maximum.reduceat(self.network.score(x), bounds)[::2])
                held, size = [], 0
        return np.concatenate(out).astype(np.float64) if out else np.zeros(0)


def evidence(found: Iterable[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Smoothed log-odds by which each feature shifts the odds of a toxic text; weak ones are left out."""
    every, bad = Counter(), Counter()
    for features, label in zip(found, toxic):
        every.update(features)
        if label:
            bad.update(features)
    rate = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    out = {}
    for feature, n in every.items():
        if n >= LEAST_TEXTS:
            odds = (bad[feature] + 2 * rate) / (n - bad[feature] + 2 * (1 - rate)) * (1 - rate) / rate
            if abs(np.log(odds)) > 1:
                out[feature] = float(np.log(odds))
    return out


def train(texts: list[str], toxic: np.ndarray, steps: int = 240, seed: int = 0) -> Model:
    """Fit a model on labelled texts.  Without a toxic or a clean text, all scores are low."""
    toxic = np.asarray(toxic, np.float32)
    first = np.arange(len(texts)) % 2 == 0
    words = lambda i: {normal(w) for w in texts[i].split()}
    # One text's features at a time, so that the driver holds little more than the counts.
    learn = lambda rows: (evidence(map(words, rows), toxic[rows]),
                          evidence((set().union(*map(n_grams, words(i))) for i in rows), toxic[rows]))
    model = Model({}, {}, Network(seed))
    if not 0 < toxic.sum() < len(toxic):
        model.network.weights["bias"][:] = -3
        return model
    model.words, model.grams = learn(np.flatnonzero(first))
    rest = np.flatnonzero(~first)
    inputs, starts, ends = model.read(texts[i].split() for i in rest)
    windows = np.lib.stride_tricks.sliding_window_view(inputs, WINDOW, axis=0)
    clean = np.flatnonzero(toxic[rest] == 0)
    rng, moments, step = np.random.default_rng(seed), {}, 0
    batches = -(-(len(rest) + len(clean)) // 384)
    epochs = max(2, steps // batches)
    for epoch in range(epochs):
        # The most suspicious window stands for its text: first by its evidence, then by the network's own score.
        if epoch in (0, epochs // 2):
            suspicion = model.network.score(inputs) if epoch else np.convolve(inputs.sum(axis=1), np.ones(WINDOW), "valid")
            worst = [a + int(np.argmax(suspicion[a:b])) for a, b in zip(starts, ends)]
        # Clean texts add one at random.
        x = windows[worst + rng.integers(starts[clean], ends[clean]).tolist()]
        y = np.concatenate([toxic[rest], np.zeros(len(clean), np.float32)])
        for part in np.array_split(rng.permutation(len(x)), batches):
            _, slopes = model.network.gradients(np.ascontiguousarray(x[part].transpose(2, 0, 1)), y[part])
            step += 1
            for name, slope in slopes.items():
                mean, square = moments.get(name, (0, 0))
                moments[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
                model.network.weights[name] -= (0.02 * (mean / (1 - 0.9 ** step))
                                                / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def train_from(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Model:
    """Train on the texts that ``labels`` (``doc_id``, ``toxic``) marks, at most ``limit`` of them.

    Rows whose CRC-32 of the id is divisible by five are held out and never
    seen.  The sample is the rows with the smallest hashes, so reruns agree.
    Null texts, ids and labels are skipped.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    # Of a repeated id, one label counts, and toxic prevails.
    marked = (marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(marked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def held_out():
    """Whether a row's id is in the fifth of ids that training never sees; null ids aren't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity(model: Model):
    """A column function that gives the toxicity (0 to 1) of a text column; a null text counts as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return score


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a model trained on ``labels`` finds toxic."""
    return docs.where(toxicity(train_from(docs, labels))("text") < 0.5)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents")
    score = toxicity(train_from(docs, table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
