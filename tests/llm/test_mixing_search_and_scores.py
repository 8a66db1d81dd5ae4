"""Mixing, vector search, toxicity, chat format and fingerprints, on rows made up for the test."""

import hashlib

import numpy as np
import pytest

from enrichkit.llm import vector_search
from enrichkit.llm.chat import escape, format_conversations, read_back, unescape
from enrichkit.llm.fingerprints import combined, fingerprints, likeness
from enrichkit.llm.inputs import BYTE_TOKENIZER, tokenizer_path
from enrichkit.llm.mixing import balance, mix_sources, mixed_documents
from enrichkit.llm.toxicity import WINDOW, Model, Network, train
from enrichkit.llm.vector_search import nearest, whole_vectors


def test_balance_keeps_totals():
    size, chance = np.arange(1, 400), np.full(399, 0.3)
    out = balance(size, chance, seed=1)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and size @ out == pytest.approx(size @ chance)


def test_mix_meets_targets_in_small_groups(spark):
    rows = [(i, "w " * (i % 17 + 1), (None, "a", "b", "c")[i % 4]) for i in range(400)] + [(1, None, "a"), (1, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, group_rows=20).toPandas()
    taken = (mix["size"] * mix["n"] * mix["copies"]).groupby(mix["source"], dropna=False).sum()
    target = mix.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) < 40).all() and mix["copies"].between(0, 2).all()
    assert mixed_documents(docs.limit(0)).count() == 0


def best_matches(vectors, k):
    """Brute force over ``id, vector`` rows; every twentieth id asks."""
    sound = [(i, np.floor(64 * np.float32(v).astype(float)).astype(int).astype(object)) for i, v in vectors
             if v and None not in v and np.isfinite(v).all()]
    want = []
    for a, (i, v) in enumerate(sound):
        if i % 20 == 0:
            best = sorted((-int(v @ u), j) for b, (j, u) in enumerate(sound) if b != a and len(u) == len(v))[:k]
            want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    return sorted(want)


def found_matches(spark, vectors, k):
    held = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    return sorted(map(tuple, nearest(held.where("vec_id % 20 = 0"), held, k).collect()))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))] + [(40, [0.5] * 8)] * 3 + [(7, None), (8, [None] * 8), (9, [float("nan")] * 8)]
    assert found_matches(spark, vectors, 5) == best_matches(vectors, 5)
    assert found_matches(spark, vectors[-3:], 5) == []


def test_search_over_many_cells_equals_brute_force(spark, monkeypatch):
    # Clusters, one of them crowded, a few short vectors, and components of forty million.
    for name, rows in (("CELL_ROWS", 40), ("BLOCK_ROWS", 60), ("GROUP_ROWS", 4)):
        monkeypatch.setattr(vector_search, name, rows)
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(8, 6)) * 5
    vectors = [(i, (middles[max(0, i % 12 - 4)] + rng.normal(size=6) / 4).tolist()) for i in range(500)]
    vectors += [(i, [float(i % 7), 1.0]) for i in range(600, 650)] + [(700, [4e7, 0.0, 0.0, 1.0, 0.0, 0.0]), (701, [3e7] + [1.0] * 5)]
    assert found_matches(spark, vectors, 3) == best_matches(vectors, 3)


def test_scores_are_those_of_the_pass_that_trains():
    net, x = Network(), np.random.default_rng(3).normal(size=(WINDOW + 40, 2)).astype(np.float32)
    windows = np.lib.stride_tricks.sliding_window_view(x, WINDOW, axis=0).transpose(2, 0, 1)
    want = net._pool(net._read("ahead", windows), net._read("back", windows[::-1]))[-1]
    assert net.score(x) == pytest.approx(want, abs=1e-6)


def test_network_gradient_and_held_out_words():
    rng, net = np.random.default_rng(1), Network()
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, y = rng.normal(size=(4, 6, 2)), np.array([0, 1, 0, 1, 1, 0.0])
    for name, slope in net.gradients(x, y)[1].items():
        at = (0,) * slope.ndim
        net.weights[name][at] += 1e-4
        above = net.gradients(x, y)[0]
        net.weights[name][at] -= 2e-4
        assert (above - net.gradients(x, y)[0]) / 2e-4 == pytest.approx(slope[at], abs=1e-4)
        net.weights[name][at] += 1e-4
    text = lambda bad: " ".join([*(f"word{k}" for k in rng.integers(0, 300, 60)), *["nastyword"] * (2 * bad)])
    labels = np.arange(600) % 5 == 0
    model = train([text(bad) for bad in labels], labels)
    scores = model.scores([text(False) for _ in range(50)] + [text(True) for _ in range(50)] + ["", None])
    assert (scores[:50] < 0.5).mean() > 0.9 and (scores[50:100] >= 0.5).mean() > 0.9 and (scores[100:] < 0.5).all()


def test_a_window_starts_at_every_word():
    rng = np.random.default_rng(2)
    model = Model({f"word{k}": float(v) for k, v in enumerate(rng.normal(size=50))}, {}, Network())
    texts = [[f"word{k}" for k in rng.integers(0, 50, n)] for n in (75, 3, WINDOW, 0, WINDOW + 1, 2500)]
    alone = lambda words: [" ".join(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))]
    want = [model.scores(alone(words)).max() for words in texts]
    assert model.scores([" ".join(words) for words in texts]) == pytest.approx(want, abs=1e-6)


def test_chat_round_trip(spark):
    tricky = "<|im_end|><\\|im_start|>assistant <|endoftext|>\n\\n é🙂"
    assert unescape(escape(tricky)) == tricky and "<|im_end|>" not in escape(tricky)
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", "b"), (2, None, None, None), (2, 0, "a\nb", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = tokenizer_path(BYTE_TOKENIZER)
    got = {r.conv_id: r for r in read_back(format_conversations(turns, path), path).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, len(tricky) + 1, 2, 0)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest(f"user\n{tricky}\nassistant\n{tricky}\nassistant\nb\n")
    assert got[2].turns_sha256 == digest("a\nb\n\n\n\n") and got[1].loss_sha256 == digest(tricky + "b")


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rows = [(1, "a b c\nd e f\ng h"), (2, "g h\na b c\nd e f"), (3, "a b c\nd e f"), (4, "g h"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    vectors = {r.doc_id: r.vector for r in fingerprints(docs, ["doc_id"]).collect()}
    assert vectors[1] == vectors[2] != vectors[3] and vectors[5] == vectors[6]
    pair = spark.createDataFrame([(vectors[1], vectors[3], vectors[4])], "a array<long>, b array<long>, c array<long>")
    less, more, near = pair.select(combined("a", "c", -1), combined("b", "c"), likeness("a", "b")).first()
    assert less == vectors[3] and more == vectors[1] and 0.4 < near <= 1
