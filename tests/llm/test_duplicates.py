"""Near duplicates, repeated lines and repeated passages against brute force, on rows made up for the test."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from enrichkit.llm.near_duplicates import (links_within, near_duplicate_classes, similarity, weighted_runs,
                                           without_near_duplicates)
from enrichkit.llm.repeated_lines import without_repeated_lines
from enrichkit.llm.repeated_passages import without_repeated_passages


def words(seed, n):
    return [f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(20, 280, 40)]
    passage = words(2, 50)
    return [" ".join(base), " ".join(base), *near, " ".join(base[:150] + words(3, 150)), None, "", "one two",
            " ".join(words(4, 40) + passage + words(5, 9)), "\n".join(passage), " ".join(["again"] * 80), " ".join(words(6, 34))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 3 else i, t, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, hits string, bucket string")


def jaccard(a, b):
    runs = lambda t: {tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))}
    a, b = runs((a or "").split()), runs((b or "").split())
    return len(a & b) / len(a | b)


def test_classes_join_all_similar_texts(docs, texts):
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, a in enumerate(texts):
        for j in range(i):
            if jaccard(a, texts[j]) >= 0.8:
                parent[root(i)] = root(j)
    want = Counter(root(i) for i in range(len(texts)))
    rows = near_duplicate_classes(docs).collect()
    assert sorted(Counter(bytes(r.class_key) for r in rows).values()) == sorted(want.values())
    kept = without_near_duplicates(docs)
    assert kept.count() == len(want) and kept.columns == docs.columns


def test_large_buckets_lose_no_link():
    # Copies edited more and less, some with a repeated passage, in two parts.
    base, rng = words(7, 120), random.Random(3)
    made = [[w for w in base if rng.random() > k % 20 / 100] + base[:9] * (k % 3 == 0) for k in range(80)]
    made = sorted({" ".join(t) for t in made})
    runs = [weighted_runs(t) for t in made]
    want = [i for i in range(len(made))]
    for i, a in enumerate(runs):
        for j in range(i):
            if similarity(a, runs[j]) >= 0.8:
                want = [want[i] if x == want[j] else x for x in want]
    got = [i for i in range(len(made))]
    rows = pd.DataFrame({"part": [i % 2 for i in got], "text_key": [bytes([i]) for i in got],
                         "class_key": [bytes([i]) for i in got], "text": made})
    for low, high in ((0, 0), (0, 1), (1, 1)):
        part = rows[rows["part"].isin([low, high])].assign(low=low, high=high)
        for src, dst in links_within(part).itertuples(index=False):
            got = [got[src[0]] if x == got[dst[0]] else x for x in got]
    groups = lambda labels: {tuple(i for i, x in enumerate(labels) if x == y) for y in labels}
    assert groups(got) == groups(want) and 1 < len(groups(want)) < len(made)


def test_repeated_passages(docs, texts):
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for i, w in enumerate(split):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        want.append((None if i == 3 else i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, without_repeated_passages(docs).collect()), key=str) == sorted(want, key=str)


def test_later_runs_of_lines_go_and_first_ones_stay(spark):
    run = "a\nb\nc\nd"
    rows = [(1, f"first\n{run}\nend", 5), (2, f"{run}\nother", 5), (3, "a\nb", 3), (4, "x\nx\nx\nx\nx\nx\nx", 13),
            (None, run, 7), (5, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {(r.doc_id, r.text) for r in without_repeated_lines(docs).collect()}
    assert got == {(1, f"first\n{run}\nend"), (2, "other"), (3, "a\nb"), (4, "x\nx\nx"), (None, ""), (5, None), (5, "")}


def test_lines_against_brute_force(spark):
    # Lines made up for the test, few enough to repeat often; some are blank.
    rng, run, least = random.Random(8), 3, 4
    texts = [[rng.choice(["", " ", "a", "b", "c d", "e f g", "h i j k"]) for _ in range(rng.randrange(1, 15))] for _ in range(60)]
    places = defaultdict(list)
    for i, lines in enumerate(texts):
        for size in range(1, run + 1):
            for at in range(len(lines) - size + 1):
                window = tuple(lines[at:at + size])
                if sum(len(line.split()) for line in window) >= (1 if size == run else least):
                    places[window].append((i, at))
    gone = {(i, at + k) for window, found in places.items() for i, at in found
            if i != found[0][0] or at >= found[0][1] + len(window) for k in range(len(window))}
    want = ["\n".join(line for at, line in enumerate(lines) if (i, at) not in gone) for i, lines in enumerate(texts)]
    docs = spark.createDataFrame([(i, "\n".join(lines), "own", "key", "gone") for i, lines in enumerate(texts)],
                                 "doc_id long, text string, own string, key string, gone string")
    got = without_repeated_lines(docs, run, least)
    assert got.columns == docs.columns and [r.text for r in got.orderBy("doc_id").collect()] == want


def test_blank_lines_alone_are_no_run_and_long_texts_work(spark):
    long = "\n".join(f"line {i}" for i in range(30_000))
    rows = [(0, "a\n\n\n\nb"), (1, "e f\n\n\n\ng"), (2, long), (3, long + "\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(without_repeated_lines(docs).collect()) == rows[:3] + [(3, "last")]


def test_one_or_two_lines_of_many_words_count_as_a_run(spark):
    line = lambda seed, n: " ".join(words(seed, n))
    whole, most, half, rest, short = line(1, 50), line(2, 49), line(3, 30), line(4, 20), line(5, 19)
    texts = [whole, whole, f"start\n{whole}\nend", most, most, f"{half}\n{rest}", f"a\n{half}\n{rest}", f"{half}\n{short}",
             f"b\n{half}\n{short}", f"{line(6, 60)}\n{line(6, 60)}", f"{half}\n{half}\n{half}"]
    want = [whole, "", "start\nend", most, most, f"{half}\n{rest}", "a", f"{half}\n{short}",
            f"b\n{half}\n{short}", line(6, 60), f"{half}\n{half}\n{half}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()] == want


def test_empty_tables(docs):
    none = docs.limit(0)
    assert not without_near_duplicates(none).count() + without_repeated_lines(none).count() + without_repeated_passages(none).count()
