"""What each stage of the corpus pipeline keeps, on documents and labels made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def words(seed, n, kind="w"):
    rng = random.Random(seed)
    return [f"{kind}{rng.randrange(3000)}" for _ in range(n)]


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)], COLUMNS)


def test_toxic_documents_go_and_clean_ones_stay(spark, scratch):
    # "vile0" to "vile4" stand in for insults.
    rng = random.Random(5)
    texts = [" ".join(words(i, 60) + [f"vile{rng.randrange(5)}" for _ in range(6)] * (i % 4 == 0)) for i in range(600)]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = table(spark, texts + [None, ""])
    kept = STAGES["toxicity"](spark, docs, scratch)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    toxic, clean = set(range(0, 600, 4)), set(range(602)) - set(range(0, 600, 4))
    assert len(ids & toxic) <= 0.1 * len(toxic) and len(ids & clean) >= 0.95 * len(clean)


def test_repeated_lines_and_near_copies_go(spark, scratch):
    lines = ["\n".join(" ".join(words(10 * i + k, 8)) for k in range(12)) for i in range(4)]
    near = lines[1].split(" ")
    near[40] = "changed"
    shared = "\n".join(lines[0].split("\n")[:4])
    docs = table(spark, [lines[0], f"{shared}\n{lines[2]}", lines[1], " ".join(near).replace("\n", " "), lines[3], None])
    cleaned = STAGES["repeated lines"](spark, docs, scratch)
    texts = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    assert texts[1] == (lines[2], len(lines[2])) and texts[0][0] == lines[0] and texts[5] == (None, None)
    kept = STAGES["near duplicates"](spark, cleaned, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4, 5]


def test_mix_and_packing_keep_whole_documents(spark, scratch):
    docs = table(spark, [" ".join(words(i, 30)) for i in range(60)]).unionByName(
        table(spark, [" ".join(words(100 + i, 30)) for i in range(60)], "b"))
    mixed = STAGES["source mix"](spark, docs, scratch)
    assert mixed.columns == docs.columns and mixed.count() == pytest.approx(180, abs=4)
    assert {(r.source, r.text) for r in mixed.collect()} <= {(r.source, r.text) for r in docs.collect()}
    pieces = STAGES["packing"](spark, mixed, scratch).toPandas()
    assert len(pieces) == mixed.count()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 4096
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
