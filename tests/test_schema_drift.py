"""The JSON path survey against SQLite's json_tree over the same bodies."""

import os
import re
import resource
import sqlite3
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from enrichkit.operators import json_paths
from enrichkit.plans.profiles import api_schema_drift
from enrichkit.sources.tables import API_RESPONSES, read_table

TYPES = {"object": "object", "array": "array", "integer": "integer", "real": "number",
         "text": "string", "true": "boolean", "false": "boolean", "null": "null"}


def sqlite_survey(bodies):
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE b (id INTEGER, body TEXT)")
    con.executemany("INSERT INTO b VALUES (?, ?)", bodies)
    rows = con.execute("""
        SELECT b.id, t.fullkey, t.type FROM b, json_tree(b.body) AS t
        WHERE json_valid(b.body) AND json_type(b.body) = 'object'""").fetchall()
    docs, occ = defaultdict(set), defaultdict(int)
    for rid, fullkey, typ in rows:
        path = re.sub(r"\[[0-9]+\]", "[]", fullkey)[1:].lstrip(".")
        path = re.sub(r'"((?:[^"\\]|\\.)*)"', lambda m: m.group(1), path)  # SQLite quotes some keys
        key = (path, TYPES[typ])
        docs[key].add(rid)
        occ[key] += 1
    return {k: (len(docs[k]), occ[k]) for k in docs}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_survey_matches_sqlite(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    responses = read_table(spark, folder, API_RESPONSES)
    bodies = [(r[0], r[1]) for r in responses.select("response_id", "body").collect()]
    got = {(r["path"], r["json_type"]): (r["documents"], r["occurrences"])
           for r in api_schema_drift(responses).collect()}
    assert got == sqlite_survey(bodies)


def test_long_documents_do_not_gather_in_a_worker(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "FRESH_WORKER", "1")  # other tests' workers may be large
    # In place of its paths, each document gives the most memory (KB) that its worker has taken so far.
    monkeypatch.setattr(json_paths, "document_paths", lambda *_: {
        ("", "object"): resource.getrusage(resource.RUSAGE_SELF).ru_maxrss})
    docs = spark.range(0, 2_000, 1, 1).select("id", F.repeat(F.lit("x"), 200_000).alias("body"))
    survey = json_paths.json_path_survey(docs, "id", "body").first()
    assert survey.documents == 2_000
    assert survey.occurrences / survey.documents < 150_000
