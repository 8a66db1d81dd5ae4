"""Classes of near-duplicate documents, by ProbMinHash, banding and exact verification.

A text is its runs of five words, each weighted by how often it occurs.  Two
texts are near duplicates if their probability Jaccard similarity, which for
runs that occur once is the usual Jaccard similarity, is 0.8 or more.

Every run sends arrivals of a Poisson process, at a rate equal to its weight, to
random components of a signature; each component keeps its earliest arrival's
run.  Components of two texts agree with a probability equal to their
similarity.  A run stops once its next arrival is later than all components'
earliest.  Bands of components put similar texts into common buckets.

Exact copies are one text from the start.  Each text is first compared with one
leader, the text of its buckets that shares most buckets with others.  Buckets
whose texts are then in one class are done, so these comparisons grow with the
number of texts, not with the square of a group.

The others hold texts that are alike, but not near duplicates of their leader,
such as much edited copies of one page.  Texts with too many runs of their own
to be a near duplicate of any other leave.  The rest are dealt into parts of
bounded size, and each two parts of a bucket meet in a task, which finds common
runs through an index.  So no link between two classes is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from enrichkit.config import materialize
from enrichkit.llm.inputs import WORD, document_key, table, text_digest, unused
from enrichkit.llm.word_hashes import mixed, run_hashes, word_hashes, words_of
from enrichkit.operators.components import connected_components

RUN_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share no band with a probability of 3 in 100,000.
BANDS, BAND_SIZE = 20, 4
# Texts that are compared with a leader in one task.
LED_TEXTS = 1_000
# Characters in a part of a bucket; bounds what a task holds at once.
PART_CHARS = 500_000
# Words signed at once; bounds the memory of a Python worker.
SLICE_WORDS = 200_000


def weighted_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word runs of a text and how often each occurs; a shorter text is one run."""
    hashes = word_hashes(words_of(text))
    return np.unique(run_hashes(hashes, min(RUN_WORDS, max(1, len(hashes)))), return_counts=True)


def signatures(runs: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One row of ``size`` components for each text; texts without words get zeros."""
    text = np.repeat(np.arange(len(runs)), [len(r) for r, _ in runs])
    run = np.concatenate([r for r, _ in runs]) if runs else np.zeros(0, np.uint64)
    rate = np.concatenate([n for _, n in runs]).astype(float) if runs else np.zeros(0)
    first = np.full(len(runs) * size, np.inf)
    winner = np.zeros(len(runs) * size, np.uint64)
    time, state = np.zeros(len(run)), run.copy()
    while len(run):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(32)).astype(float) + 0.5) / 2.0 ** 32) / rate
        place = text * size + (state & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(first, place, time)
        won = time == first[place]
        winner[place[won]] = run[won]
        going = time < first.reshape(-1, size).max(axis=1)[text]
        text, run, rate, time, state = text[going], run[going], rate[going], time[going], state[going]
    return winner.reshape(-1, size)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets; 1 for two empty ones.

    It is the sum over common elements d of 1 / sum over all elements e of
    max(a[e] / a[d], b[e] / b[d]).
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    if a[1].max() == b[1].max() == 1:  # the usual Jaccard similarity
        shared = int((a[0][np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)] == b[0]).sum())
        return shared / (len(a[0]) + len(b[0]) - shared)
    every = np.union1d(a[0], b[0])
    wa, wb = np.zeros(len(every)), np.zeros(len(every))
    wa[np.searchsorted(every, a[0])], wb[np.searchsorted(every, b[0])] = a[1], b[1]
    common = (wa > 0) & (wb > 0)
    # Elements e with a[e] / b[e] above a[d] / b[d] count with a, the others with b.
    with np.errstate(divide="ignore"):
        ratio = wa / wb
    order = np.argsort(ratio)
    sum_b, sum_a = np.cumsum([0, *wb[order]]), np.cumsum([0, *wa[order]])
    at = np.searchsorted(ratio[order], ratio[common], side="right")
    return float(np.sum(1 / (sum_b[at] / wb[common] + (sum_a[-1] - sum_a[at]) / wa[common])))


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, start, held = [], 0, 0
            for row, text in enumerate(batch.column(2)):
                runs.append(weighted_runs(text.as_py()))
                held += len(runs[-1][0])
                if held >= SLICE_WORDS or row + 1 == batch.num_rows:
                    parts = signatures(runs).reshape(-1, BAND_SIZE)
                    bands = mixed(row_hashes(parts) + np.tile(np.arange(BANDS, dtype=np.uint64), len(runs)))
                    offsets = pa.array(np.arange(len(runs) + 1, dtype=np.int32) * BANDS)
                    own = batch.slice(start, len(runs))
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), own.column(1), pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64)))],
                        ["doc_id", "text_key", "bands"])
                    runs, start, held = [], row + 1, 0

    return (docs.select(F.col("doc_id").cast("long"), text_digest().alias("text_key"), "text")
            .mapInArrow(sign, "doc_id long, text_key binary, bands array<long>"))


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    total = rows[:, 0].copy()
    for column in rows.T[1:]:
        total = mixed(total) + column
    return total


# Rows come sorted by leader, so a few texts are enough.
@functools.lru_cache(maxsize=8)
def _recent_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    return weighted_runs(text)


@F.pandas_udf(BooleanType())
def near(leaders: pd.Series, others: pd.Series) -> pd.Series:
    """Whether two texts are near duplicates."""
    return pd.Series([similarity(_recent_runs(a), _recent_runs(b)) >= SIMILARITY
                      for a, b in zip(leaders, others)], dtype=bool)


def links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join all classes with near duplicates between the parts ``low`` and ``high``.

    ``rows`` has ``low, high, part, text_key, class_key, text``.  Texts that a
    link has joined already get no second one.
    """
    runs = [weighted_runs(text) for text in rows["text"]]
    sizes = np.array([len(r) for r, _ in runs])
    every, ids = np.unique(np.concatenate([r for r, _ in runs]), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    holders, counts = np.repeat(np.arange(len(runs)), sizes)[order], np.concatenate([n for _, n in runs]).astype(float)[order]
    held_by = np.bincount(ids, minlength=len(every))
    starts, offsets = np.cumsum(held_by) - held_by, np.cumsum(sizes) - sizes
    totals = np.array([n.sum() for _, n in runs], dtype=float)
    once = totals == sizes
    label = pd.factorize(rows["class_key"].map(bytes))[0]
    keys, links = rows["text_key"].to_numpy(), []
    low, high = (rows["part"].to_numpy() == rows[side].iloc[0] for side in ("low", "high"))
    # Texts of the largest class need no search of their own: the others find them.
    largest = label == np.bincount(label).argmax()
    for i in np.flatnonzero(~largest):
        wanted = (high if low[i] else low & largest) & (label != label[i])
        if not wanted.any():
            continue
        own = ids[offsets[i]:offsets[i] + sizes[i]]
        near_ones = np.zeros(len(runs), bool)
        if once[i]:  # against texts without repeated runs, counting the common ones is enough
            shared = np.bincount(np.concatenate([holders[:0], *(holders[a:a + n] for a, n in zip(starts[own], held_by[own]))]),
                                 minlength=len(runs))
            near_ones = wanted & once & (shared >= SIMILARITY * (sizes[i] + sizes - shared) - 1e-6)
            wanted = wanted & ~once
        if wanted.any():
            reach = held_by[own]
            at = np.arange(reach.sum()) + np.repeat(starts[own] - np.cumsum(reach) + reach, reach)
            asked = wanted[holders[at]]
            other, theirs, ours = holders[at][asked], counts[at][asked], np.repeat(runs[i][1], reach)[asked]
            # Never below the similarity: of the larger ratios in its sums, this takes the first text's for all common runs.
            apart = totals - np.bincount(other, theirs, len(runs))
            most = np.bincount(other, 1 / (totals[i] / ours + apart[other] / theirs), len(runs))
            near_ones |= wanted & (most >= SIMILARITY - 1e-9)
        for j in np.flatnonzero(near_ones):
            if label[j] != label[i] and similarity(runs[i], runs[j]) >= SIMILARITY:
                links.append((keys[i], keys[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame(links, columns=["src", "dst"])


def _links_between_parts(buckets: DataFrame, held: DataFrame) -> DataFrame:
    """Links between texts of different classes in a bucket: ``src, dst``.

    ``buckets`` has ``bucket, text_key, class_key``; ``held`` has each text and its ``key``.
    """
    sizes = held.select(F.col("key").alias("text_key"), F.length("text").alias("chars"))
    # Texts that are alike meet in several buckets, often with no others; one bucket of the same texts is enough.
    same = [F.bit_xor(F.xxhash64("text_key", F.lit(i))).alias(f"same_{i}") for i in range(2)]
    parts = (buckets.join(sizes, "text_key").groupBy("bucket")
             .agg(F.min("class_key").alias("least"), F.max("class_key").alias("most"), F.sum("chars").alias("chars"), *same)
             .where(F.col("least") != F.col("most"))
             .groupBy("least", "most", "chars", "same_0", "same_1").agg(F.min("bucket").alias("bucket"))
             .select("bucket", F.ceil((F.col("chars") + 1) / PART_CHARS).alias("parts")))
    dealt = (buckets.join(parts, "bucket")
             .withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("bucket", "text_key", "class_key", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    return (dealt.join(held.select(F.col("key").alias("text_key"), "text"), "text_key")
            .groupBy("bucket", "low", "high").applyInPandas(links_within, "src binary, dst binary").distinct())


def _near_links(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """The near duplicates among ``text_key, leader``, as ``src, dst``.

    A leader of many texts is dealt to several tasks, with as many of them each.
    """
    shares = pairs.groupBy("leader").agg(F.ceil(F.count("*") / LED_TEXTS).cast("int").alias("shares"))
    texts = held.select("key", "text")
    leaders = (shares.join(texts.select(F.col("key").alias("leader"), F.col("text").alias("a")), "leader")
               .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares"))
    led = (pairs.join(shares, "leader").withColumn("share", F.pmod(F.xxhash64("text_key"), "shares").cast("int"))
           .join(texts.select(F.col("key").alias("text_key"), F.col("text").alias("b")), "text_key"))
    return (led.join(leaders, ["leader", "share"]).where(near("a", "b"))
            .select(F.col("text_key").alias("src"), F.col("leader").alias("dst")))


def _undecided(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one class, with their ``class_key``."""
    labelled = buckets.select("bucket", "text_key").join(
        classes.select(F.col("node").alias("text_key"), F.col("component").alias("class_key")), "text_key")
    mixed_ones = (labelled.groupBy("bucket").agg(F.min("class_key").alias("least"), F.max("class_key").alias("most"))
                  .where("least != most").select("bucket"))
    return labelled.join(mixed_ones, "bucket")


def _runs_of(rows: DataFrame) -> DataFrame:
    """Every distinct run of each text and its weight: ``key, run, weight``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                runs, counts = weighted_runs(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * len(runs), pa.binary()), pa.array(runs.view(np.int64)),
                     pa.array(counts.astype(np.int64))], ["key", "run", "weight"])

    return rows.select("key", "text").mapInArrow(read, "key binary, run long, weight long")


def _can_match(held: DataFrame) -> DataFrame:
    """The keys of texts that share enough runs with the others to be a near duplicate of one.

    The similarity of two texts is never above the share of either one's weight
    that lies in common runs, so runs that one text alone holds tell it apart.
    """
    alone = (_runs_of(held).groupBy("run").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("weight").alias("weight"))
             .where("n = 1").groupBy("key").agg(F.sum("weight").alias("alone")))
    total = F.greatest(F.regexp_count("text", F.lit(WORD)) - (RUN_WORDS - 1), F.lit(1))
    return (held.select("key", total.alias("total")).join(alone, "key", "left")
            .where(F.coalesce("alone", F.lit(0)) <= (1 - SIMILARITY) * F.col("total") + 1e-6).select("key"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id, text_key, class_key, class_id``.  Documents
    that are linked, directly or through others, share a class; its id is the
    smallest ``doc_id`` in it.  Texts without words are copies of each other.
    """
    signed = materialize(_signed(docs), "near-signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"))
    members = texts.select("text_key", "doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(members.join(shared, "bucket"), "near-buckets")

    # One copy of each text that has to be compared, found by its own id so that copies don't meet in a task.
    wanted = buckets.select(document_key(F.col("text_key")).alias("wanted")).distinct()
    held = materialize(_texts(docs, wanted), "near-texts")
    nodes = held.select(F.col("key").alias("node"))

    # The less a text of a group was edited, the more buckets it shares with others; that makes it their leader.
    reach = buckets.groupBy("text_key").agg(F.sum("n").alias("reach"))
    leaders = buckets.join(reach, "text_key").groupBy("bucket").agg(F.max(F.struct("reach", "text_key")).alias("leader"))
    pairs = (buckets.join(leaders, "bucket").groupBy("text_key").agg(F.max("leader").alias("leader"))
             .select("text_key", F.col("leader.text_key").alias("leader")).where("text_key != leader"))
    links = materialize(_near_links(materialize(pairs, "near-pairs"), held), "near-links")
    classes = connected_components(nodes, links)

    rest = materialize(_undecided(buckets, classes), "near-undecided")
    open_texts = held.join(rest.select(F.col("text_key").alias("key")).distinct(), "key", "left_semi")
    rest = materialize(rest.join(_can_match(open_texts).withColumnRenamed("key", "text_key"), "text_key"), "near-undecided")
    more = materialize(_links_between_parts(rest, held), "near-links")
    if not more.isEmpty():
        classes = connected_components(nodes, links.unionByName(more))
    joined = (signed.select("doc_id", "text_key").join(classes, signed["text_key"] == classes["node"], "left")
              .select("doc_id", "text_key", F.coalesce("component", "text_key").alias("class_key")))
    ids = joined.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return joined.join(ids, "class_key").select("doc_id", "text_key", "class_key", "class_id")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    held = docs.select(document_key().alias("own"), "text").join(wanted, F.col("own") == F.col("wanted"), "left_semi")
    return held.dropDuplicates(["own"]).select(F.col("own.digest").alias("key"), "text")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id (null ids last), then digest."""
    own, key = unused("own", docs), unused("key", docs)
    kept = near_duplicate_classes(docs).groupBy("class_key").agg(F.min(document_key(F.col("text_key"))).alias(key)).select(key)
    return (docs.withColumn(own, document_key()).join(kept, F.col(own) == F.col(key), "left_semi")
            .dropDuplicates([own]).select(*docs.columns))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its class of near duplicates."""
    return near_duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")
