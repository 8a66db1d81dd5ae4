import os

import pytest

from enrichkit.sources.http import fetch_pages
from enrichkit.plans.visits import site_counts


def test_fetch_pages_from_files(spark, scratch):
    # pages made up for the test
    paths = []
    for i in range(5):
        p = os.path.join(scratch, f"page{i}.json")
        with open(p, "w", encoding="utf-8") as fh:
            fh.write('{"results": [], "seed": "%d"}' % i)
        paths.append("file://" + p)
    paths.append("file://" + os.path.join(scratch, "missing.json"))
    reqs = spark.createDataFrame([(u,) for u in paths], "url string")
    got = {r["url"]: r for r in fetch_pages(reqs, retries=0, parallelism=3).collect()}
    assert len(got) == 6
    assert got[paths[2]]["body"] == '{"results": [], "seed": "2"}'
    assert got[paths[-1]]["body"] is None and got[paths[-1]]["error"]


def test_http_data_source(spark, scratch):
    from enrichkit.sources.http import scan_http
    # pages made up for the test
    urls = []
    for i in range(4):
        p = os.path.join(scratch, f"doc{i}.json")
        with open(p, "w", encoding="utf-8") as fh:
            fh.write('{"seed": "%d"}' % i)
        urls.append("file://" + p)
    df = scan_http(spark, urls, partitions=3, retries=0)
    assert df.rdd.getNumPartitions() == 3
    got = {r["url"]: r["body"] for r in df.collect()}
    assert got == {u: '{"seed": "%d"}' % i for i, u in enumerate(urls)}


def test_parse_json_fixed_and_inferred(spark, scratch):
    from enrichkit.operators.nested import parse_json
    docs = spark.createDataFrame([(1, '{\n  "a": 1,\n  "b": "x\\ny"\n}'), (2, '{"a": 2}')], "id int, doc string")
    inferred = parse_json(docs, "doc", work_dir=f"{scratch}/land")
    got = sorted((r["id"], r["doc"]["a"], r["doc"]["b"]) for r in inferred.collect())
    assert got == [(1, 1, "x\ny"), (2, 2, None)]
    fixed = parse_json(docs, "doc", "a long")
    assert sorted(r["doc"]["a"] for r in fixed.collect()) == [1, 2]


def test_fetch_and_land(spark, scratch):
    from enrichkit.sources.http import fetch_and_land
    # a page made up for the test
    page = os.path.join(scratch, "p.json")
    with open(page, "w", encoding="utf-8") as fh:
        fh.write('{"results": []}')
    reqs = spark.createDataFrame([("file://" + page,)], "url string")
    landed = fetch_and_land(reqs, f"{scratch}/landed", retries=0)
    assert [r["body"] for r in landed.collect()] == ['{"results": []}']
    os.remove(page)
    assert [r["body"] for r in landed.collect()] == ['{"results": []}']
