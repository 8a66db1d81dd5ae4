"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from enrichkit.llm import hard_negatives
from enrichkit.llm.hard_negatives import mine, scan

SCHEMA = "vec_id long, embedding array<double>, label int, is_anchor boolean, cell string, place int"


def brute_force(rows, scale=256):
    sound = [(i, [int(np.floor(scale * x)) for x in v], label, anchor) for i, v, label, anchor in rows
             if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and len(v) == 6]
    out = []
    for a, (i, v, label, anchor) in enumerate(sound):
        if not anchor:
            continue
        scores = [(-sum(x * y for x, y in zip(v, u)), j, b) for b, (j, u, _, _) in enumerate(sound) if b != a]
        same = sorted(s for s in scores if sound[s[2]][2] == label)[:5]
        other = sorted(s for s in scores if sound[s[2]][2] != label)
        for p, positive, _ in same:
            hits = [(n, j) for n, j, _ in other if 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(i, positive, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(hits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 6))
    near = [(i, (middles[i % 6] + rng.normal(size=6) / 5).tolist(), int(rng.integers(3)), i % 10 == 0) for i in range(400)]
    odd = [(20, [0.5] * 6, 1, True)] * 3 + [(21, None, 1, True), (22, [None] * 6, 1, True), (23, [float("inf")] * 6, 1, True),
                                            (None, [1.0] * 6, 1, True), (24, [1.0] * 6, None, True), (25, [1.0] * 5, 1, True), (26, [], 1, True)]
    return near + odd + [(27, [4e7, 0.0, 0.0, 0.0, 0.0, 0.0], 2, False), (28, [-1.0] * 6, 7, True)]


def test_equals_brute_force(spark, rows, monkeypatch):
    for name, value in {"BLOCK_ROWS": 30, "GROUP_ROWS": 4, "GROUPS_PER_TASK": 2, "CELLS": 5, "STRIDE": 2}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame([(*r, "n/a", 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, mine(table).collect())) == brute_force(rows)


def test_scores_beyond_64_bits_are_compared_exactly():
    big = np.array([[1 << 40, (1 << 40) + 1, 3]], dtype=object)
    (rows, scores), = scan(big, np.array([1 << 40], dtype=object), np.ones(3, bool), [(0, 1 << 90)], 2)
    assert rows.tolist() == [1, 0] and scores.tolist() == [(1 << 80) + (1 << 40), 1 << 80]


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).count() == 0
