"""Operators checked against brute-force versions on small generated inputs."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from enrichkit.operators.aggregates import first_arrival
from enrichkit.operators.components import connected_components
from enrichkit.operators.json_paths import json_path_survey
from enrichkit.operators.ranking import top_k_distinct_per_group, top_n
from enrichkit.operators.versions import change_versions, latest_per_key, merge_latest


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # a long chain to force several rounds
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(250, 299)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r[0]: r[1] for r in got.collect()} == brute_components(nodes, edges)


def test_top_k_distinct_matches_dense_rank(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), f"u{i}", rng.randint(0, 40)) for i in range(600)]
    rows += [("hot", f"h{i}", rng.randint(0, 5000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, u string, v int")
    got = {(r["g"], r["u"]): r["rank"] for r in top_k_distinct_per_group(df, ["g"], "v", 3, salt_buckets=16).collect()}
    want = {}
    by_group = defaultdict(list)
    for g, u, v in rows:
        by_group[g].append((u, v))
    for g, members in by_group.items():
        top = sorted({v for _, v in members}, reverse=True)[:3]
        for u, v in members:
            if v in top:
                want[(g, u)] = top.index(v) + 1
    assert got == want


def test_top_n(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "s string, n int")
    got = [tuple(r) for r in top_n(df, [F.col("n").desc(), F.col("s")], 3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_first_arrival(spark):
    rows = [(1, 20, "k2", "ann", 5), (1, 10, "k9", "ann", 5), (1, 10, "k3", "ann", 6),
            (2, 30, "k1", "bob", 1), (2, 30, "k1", "bob", 1)]
    df = spark.createDataFrame(rows, "id int, landed int, key string, who string, amt int")
    got = sorted(tuple(r) for r in first_arrival(df, "id", ["landed", "key"]).collect())
    assert got == [(1, 10, "k3", "ann", 6), (2, 30, "k1", "bob", 1)]


def test_latest_and_merge_idempotent(spark):
    cur = spark.createDataFrame([("a", 1, "x"), ("b", 5, "y")], "k string, t int, v string")
    batch = spark.createDataFrame([("a", 3, "x2"), ("b", 2, "old"), ("c", 1, "z"), (None, 9, "n")],
                                  "k string, t int, v string")
    once = merge_latest(cur, batch, "k", ["t"])
    twice = merge_latest(once, batch, "k", ["t"])
    want = [("a", 3, "x2"), ("b", 5, "y"), ("c", 1, "z")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want
    assert sorted(tuple(r) for r in latest_per_key(batch, "k", ["t"]).collect()) == [
        ("a", 3, "x2"), ("b", 2, "old"), ("c", 1, "z")]


def test_change_versions(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("a", 4, "x"), ("b", 1, None), ("b", 2, None)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted(tuple(r) for r in change_versions(df, "k", ["t"], ["v"], start="t")
                 .select("k", "valid_from", "valid_to", "v").collect())
    assert got == [("a", 1, 3, "x"), ("a", 3, 4, "y"), ("a", 4, None, "x"), ("b", 1, None, None)]


def test_json_path_survey(spark):
    docs = [(1, '{"a": 1, "b": [1.5, null, {"c": true}], "d": "x"}'),
            (2, '{"a": 2.0, "b": [], "e": 1e3}'),
            (3, "not json"), (4, "[1]")]
    df = spark.createDataFrame(docs, "id long, body string")
    got = {(r["path"], r["json_type"]): (r["documents"], r["occurrences"])
           for r in json_path_survey(df, "id", "body").collect()}
    assert got == {
        ("", "object"): (2, 2), ("a", "integer"): (1, 1), ("a", "number"): (1, 1),
        ("b", "array"): (2, 2), ("b[]", "number"): (1, 1), ("b[]", "null"): (1, 1),
        ("b[]", "object"): (1, 1), ("b[].c", "boolean"): (1, 1), ("d", "string"): (1, 1),
        ("e", "number"): (1, 1),
    }


def test_change_versions_matches_window_with_hot_key(spark):

    rng = random.Random(11)
    rows = [("hot", t, rng.choice("xy"), rng.choice([None, "p"])) for t in range(2000)]
    rows += [(f"k{i % 40}", t, rng.choice("xyz"), None) for i, t in enumerate(range(2000, 2600))]
    df = spark.createDataFrame(rows, "k string, t int, v string, w string").repartition(7)
    got = sorted(tuple(r) for r in change_versions(df, "k", ["t"], ["v", "w"], start="t")
                 .select("k", "valid_from", "valid_to", "v", "w").collect())
    want = []
    by_key = defaultdict(list)
    for k, t, v, w in rows:
        by_key[k].append((t, v, w))
    for k, items in by_key.items():
        items.sort()
        starts = [it for i, it in enumerate(items) if i == 0 or it[1:] != items[i - 1][1:]]
        for i, (t, v, w) in enumerate(starts):
            want.append((k, t, starts[i + 1][0] if i + 1 < len(starts) else None, v, w))
    assert got == sorted(want)
