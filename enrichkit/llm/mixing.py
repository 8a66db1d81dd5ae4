"""Mix sources of documents to target weights by balanced sampling with the cube method.

A source that should give r times its own words includes each of its documents
r times on average: the whole part of r for sure, and once more with the
fraction as probability.  The cube method turns these probabilities into
decisions without letting the totals drift: it moves the probabilities of
three documents at a time along the direction that leaves both their number and
their words unchanged, until one of them is 0 or 1.  Two documents of a group
stay undecided.  Groups of bounded size run side by side, the undecided of many
groups meet in a next round, and the last few of a source land, together with a
dozen others, on the choice that brings its words closest to the target.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.llm.inputs import WORD, table, unused

# Weights of the sources in the order of their names, repeated; and the size of the mix.
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
# Documents that one task balances.
GROUP_ROWS = 4_000

UNITS = "doc_id long, source string, size long, n long, chance double"


def n_words(text: str = "text"):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, for one row (``source, source_size, n_units``) per source.

    Each source gets a share by weight, but at most ``MOST_COPIES`` times its
    size; what is cut off goes to the others by weight until none is above.
    With sources in the order in which they reach that limit, the common level
    is the first at which the next source stays below it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    rows = (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", weights[F.col("rank") % len(WEIGHTS)])
            .withColumn("most", F.lit(float(MOST_COPIES)) * F.col("source_size")))
    full = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct(
        F.col("most") / F.col("weight"), "rank", "level"))).over(every)["level"]
    target = F.least("most", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", "n_units", target.alias("target"))


def balance(size: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """The flight: all but two chances at most become 0 or 1, and the sums of
    ``chance`` and ``size * chance`` stay as they are."""
    chance, rng = chance.copy(), np.random.default_rng(seed).random(len(chance))
    size, out, undecided = size.astype(float).tolist(), chance.tolist(), []
    for i, p in enumerate(out):
        if not 0 < p < 1:
            continue
        undecided.append(i)
        if len(undecided) < 3:
            continue
        a, b, c = (size[k] for k in undecided)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - out[k]) / m if m > 0 else -out[k] / m for k, m in zip(undecided, move) if m)
        down = min(out[k] / m if m > 0 else (out[k] - 1) / m for k, m in zip(undecided, move) if m)
        step = up if rng[i] * (up + down) < down else -down
        for k, m in zip(undecided, move):
            moved = out[k] + step * m
            out[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        undecided = [k for k in undecided if 0 < out[k] < 1]
    return np.array(out)


def land(size: np.ndarray, chance: np.ndarray, reopened: int = 12) -> np.ndarray:
    """Decide the last few, together with ``reopened`` documents that are decided already:
    the choice whose words come closest to the expected ones, with few documents changed."""
    undecided = (chance > 0) & (chance < 1)
    out = chance.copy()
    if undecided.any():
        others = np.flatnonzero(~undecided & (size > 0))
        some = others[np.linspace(0, len(others) - 1, min(reopened, len(others)), dtype=int)]
        at = np.concatenate([np.flatnonzero(undecided), some])
        choices = np.arange(2 ** len(at))[:, None] >> np.arange(len(at)) & 1
        missed = np.abs((choices - chance[at]) @ size[at])
        changed = np.abs(choices - chance[at]).sum(axis=1)
        out[at] = choices[np.lexsort([changed, np.round(missed)])[0]]
    return out


def _fly(units: DataFrame) -> DataFrame:
    def fly(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"])
        size = (rows["size"] * rows["n"]).to_numpy()
        seed = zlib.crc32(f"{rows['source'].iloc[0]} {rows['group'].iloc[0]}".encode())
        chance = balance(size, rows["chance"].to_numpy(), seed)
        if rows["groups"].iloc[0] == 1:
            chance = land(size, chance)
        return rows[["doc_id", "source", "size", "n"]].assign(chance=chance)

    return units.groupBy("source", "group").applyInPandas(fly, UNITS)


def mix_sources(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id, source, text``; other columns are ignored.  Returns
    one row per distinct ``doc_id, source, size`` (size: number of words):
    ``n`` (rows like that; they are all treated alike), ``source_size``,
    ``target`` (words the source should give) and ``copies`` (0 to 2, for each
    of the rows).  Null sources form a source of their own.  Empty texts are
    never taken.  The same rows give the same mix.
    """
    units = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words().alias("size"))
    units = materialize(units.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                        F.count("*").alias("n_units"))
    targets = materialize(source_targets(sizes), "mix-targets")
    own = targets.withColumnRenamed("source", "own_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (units.join(own, units["source"].eqNullSafe(own["own_source"])).drop("own_source")
             .withColumn("sure", F.floor(rate)).withColumn("chance", rate - F.col("sure")))

    groups = F.ceil(F.col("n_units") / group_rows)
    flying = rated.select("doc_id", "source", "size", "n", "chance", groups.alias("groups"))
    left, decided = targets.agg(F.max(groups)).first()[0] or 0, None
    while left:
        flying = flying.withColumn("group", F.pmod(F.xxhash64("doc_id", "size", F.lit(left)), F.col("groups")))
        flown = materialize(_fly(flying), "mix-flight")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        landed = flown.where(~undecided)
        decided = landed if decided is None else decided.unionByName(landed)
        if left == 1:
            break
        # Each group leaves two at most, so the next round needs far fewer groups.
        counts = flown.where(undecided).groupBy("source").agg(F.ceil(F.count("*") / group_rows).alias("groups"))
        counts = materialize(counts.withColumnRenamed("source", "own_source"), "mix-groups")
        left = counts.agg(F.max("groups")).first()[0] or 0
        flying = flown.where(undecided).join(counts, F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
    if decided is None:
        return rated.select("doc_id", "source", "size", "n", "source_size", "target", F.col("sure").alias("copies"))
    chosen = decided.select(F.struct("doc_id", "source", "size").alias("unit"), F.col("chance").cast("long").alias("once"))
    return (rated.withColumn("own", F.struct("doc_id", "source", "size"))
            .join(chosen, F.col("own") == F.col("unit"))
            .select("doc_id", "source", "size", "n", "source_size", "target", (F.col("sure") + F.col("once")).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    own, unit, copies, copy = (unused(name, docs) for name in ("own", "unit", "copies", "copy"))
    mix = mix_sources(docs).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias(unit), F.sequence(F.lit(1), F.col("copies")).alias(copies))
    # Structs are equal if their fields are, null ones included.
    named = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source"), n_words().alias("size"))
    return (docs.withColumn(own, named).join(mix, F.col(own) == F.col(unit))
            .withColumn(copy, F.explode(copies)).select(*docs.columns))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken of each, with its source's size and target."""
    mix = mix_sources(table(spark, folder, "documents"))
    return (mix.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
