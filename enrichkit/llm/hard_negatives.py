"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Vectors are stored in blocks, dimension by dimension, each dimension with its
least and greatest value.  An anchor reads a block's dimensions in the falling
order of its own components.  What the unread ones can still add lies between
bounds that follow from those values, so after every few dimensions the vectors
that can no longer reach the anchor's windows of scores, or its best there, drop
out; the few that stay are scored in full.

The same bounds, taken over a whole group of anchors and a whole block, decide
which blocks a group is sent to.  Blocks and groups are formed of vectors that
lie close together, and positives are first sought in the anchor's own
neighbourhood, so that the bounds are close.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.config import materialize

SCALE, POSITIVES, NEGATIVES, LEAST_PERCENT = 256, 5, 5, 80
# Vectors of a block, anchors of a group, and groups that one task holds, about.
BLOCK_ROWS, GROUP_ROWS, GROUPS_PER_TASK = 16_000, 2_000, 8
# Neighbourhoods, and the vectors that their centres are chosen from.
CELLS, SAMPLE_ROWS = 64, 4_000
# Dimensions that are read between two looks at the bounds.
STRIDE = 8
# Components beyond this size have no exact whole number as a double.
LARGEST = 2.0 ** 53
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

WINDOWS = "array<struct<positive_row:bigint,positive_id:bigint,low:bigint,high:bigint>>"
PACKED = ("place long, cell int, row_ids array<long>, vec_ids array<long>, labels array<string>, "
          f"columns binary, low array<double>, high array<double>, windows array<{WINDOWS}>")
FOUND = "anchor_row long, positive_row long, positive_id long, high long, row_id long, vec_id long, score long"


def scan(columns: np.ndarray, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]],
         k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the ``k`` best vectors in each window of scores, the earlier row first among equals.

    ``columns`` has a row for each dimension; only ``eligible`` vectors take part.
    """
    left = np.flatnonzero(eligible)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)[order]
    # What the dimensions from each place on add at least and at most.
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=1), ends.max(axis=1)))
    score = np.zeros(len(left), columns.dtype)
    for at in range(0, len(order), STRIDE):
        read = order[at:at + STRIDE]
        score = score + anchor[read] @ columns[read[:, None], left]
        rest = min(at + STRIDE, len(order))
        lowest, highest = score + least[rest], score + most[rest]
        stays = np.zeros(len(left), bool)
        for low, high in windows:
            able = (highest >= low) & (lowest <= high)
            sure = lowest[(lowest >= low) & (highest <= high)]
            if len(sure) >= k:
                able &= highest >= np.partition(sure, -k)[-k]
            stays |= able
        left, score = left[stays], score[stays]
    out = []
    for low, high in windows:
        inside = (score >= low) & (score <= high)
        rows, scores = left[inside], score[inside]
        best = np.lexsort((rows, -scores))[:k]
        out.append((rows[best], scores[best]))
    return out


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with all vectors of a block or group, dimension by dimension."""
    rows = rows.sort_values(["vec_id", "row_id"])
    columns = np.stack(rows["vector"]).T.astype("<i8")
    return pd.DataFrame([{
        "place": rows["place"].iloc[0], "cell": rows["cell"].iloc[0], "row_ids": rows["row_id"].to_numpy(),
        "vec_ids": rows["vec_id"].to_numpy(), "labels": rows["label"].to_numpy(), "columns": columns.tobytes(),
        "low": columns.min(axis=1).astype(float), "high": columns.max(axis=1).astype(float),
        "windows": rows["windows"].tolist() if "windows" in rows else []}])


def centres(sample: np.ndarray) -> np.ndarray:
    """Up to ``CELLS`` vectors of the sample, each the farthest from those before it."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < CELLS:
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not far.max():
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _blocks(rows: DataFrame, size: int, purpose: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` rows of one cell each, numbered from 0; and how many there are."""
    parts = np.zeros(CELLS, int)
    for cell, count in rows.groupBy("cell").count().collect():  # CELLS rows at most
        parts[cell] = -(-count // size)
    first, n = (F.element_at(F.lit(x.tolist()), F.col("cell") + 1) for x in (np.cumsum(parts) - parts, np.maximum(parts, 1)))
    dealt = rows.withColumn("place", first + F.pmod(F.xxhash64("row_id"), n))
    return materialize(dealt.groupBy("place").applyInPandas(_pack, PACKED), purpose), int(parts.sum())


def _search(anchors: DataFrame, blocks: DataFrame, n_blocks: int, k: int, same_label: bool, near: Column) -> DataFrame:
    """The ``k`` best vectors in each anchor's windows, of the same or of other labels.

    Only pairs of a group and a block for which ``near`` holds, and whose
    bounds reach a window of the group, are searched.
    """
    groups, _ = _blocks(anchors, GROUP_ROWS, "anchor-groups")
    all_windows = F.flatten("windows")
    wanted = groups.select(F.col("place").alias("grp"), F.col("cell").alias("own_cell"), F.col("low").alias("a"), F.col("high").alias("b"),
                           F.array_min(F.transform(all_windows, lambda w: w["low"])).alias("floor"),
                           F.array_max(F.transform(all_windows, lambda w: w["high"])).alias("ceiling"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n_blocks - 1, 0)).cast("long"))).alias("place"))
    met = wanted.join(blocks.select("place", "cell", F.col("low").alias("c"), F.col("high").alias("d")), "place").where(near)

    def reach(best) -> Column:
        ends = F.transform(F.arrays_zip("a", "b", "c", "d"), lambda x: best(x["a"] * x["c"], x["a"] * x["d"], x["b"] * x["c"], x["b"] * x["d"]))
        return F.aggregate(ends, F.lit(0.0), lambda total, x: total + x)

    # Doubles are rounded; a part in a billion more than covers that.
    slack = lambda c: F.abs(c) * 1e-9 + 1
    most, least = reach(F.greatest), reach(F.least)
    pairs = (met.where((most + slack(most) >= F.col("floor")) & (least - slack(least) <= F.col("ceiling")))
             .select("grp", "place", F.floor(F.col("grp") / GROUPS_PER_TASK).alias("batch")))
    pairs = materialize(pairs, "anchor-block-pairs")
    held = blocks.join(pairs.select("place", "batch").distinct(), "place")
    asked = groups.withColumnRenamed("place", "grp").join(
        pairs.select("grp", F.col("place").alias("met_place"), F.col("batch").alias("met_batch")), "grp")

    def find(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        for block in held.itertuples():
            columns = np.frombuffer(block.columns, "<i8").reshape(len(block.low), -1)
            labels, row_ids, size = np.array(block.labels), np.array(block.row_ids), float(np.abs([block.low, block.high]).max())
            for group in asked.itertuples():
                vectors = np.frombuffer(group.columns, "<i8").reshape(len(group.low), -1).T
                # Products that 64 bits can't hold are taken as Python's whole numbers.
                huge = size * float(np.abs([group.low, group.high]).max()) * len(block.low) >= 2.0 ** 62
                values = columns.astype(object) if huge else columns
                for row, label, vector, windows in zip(group.row_ids, group.labels, vectors, group.windows):
                    eligible = ((labels == label) == same_label) & (row_ids != row)
                    best = scan(values, vector.astype(values.dtype), eligible, [(w["low"], w["high"]) for w in windows], k)
                    out += [(row, w["positive_row"], w["positive_id"], w["high"], row_ids[i], block.vec_ids[i], int(score))
                            for w, (rows, scores) in zip(windows, best) for i, score in zip(rows, scores)]
        return pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")])

    return (held.groupBy("place", "batch").cogroup(asked.groupBy("met_place", "met_batch"))
            .applyInPandas(find, FOUND))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that can take part, with their vectors as whole numbers, floor(scale * x), and a number of their own."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return (rows.withColumn("row_id", F.monotonically_increasing_id())
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.coalesce(sound, F.lit(False)))
            .select("row_id", F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "is_anchor",
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def mine(rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
         scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``rows`` has ``vec_id, embedding, label`` and the boolean ``is_anchor``;
    other columns are ignored.  Rows with a null id, label or vector, or with a
    component that is null, not finite or beyond 2^53 when scaled, take no
    part; nor do vectors of another length than most of a sample.  Repeated rows count each
    for itself.  An anchor's positives are the best ``positives`` other rows of
    its label by inner product.  Its negatives for a positive are the best
    ``negatives`` rows of other labels that score at most as high as the
    positive and at least ``least_percent`` per cent of it.  Equal scores go by
    the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    vectors = whole_vectors(rows, scale)
    sample = [r.vector for r in vectors.select("vector").orderBy(F.xxhash64("row_id")).limit(SAMPLE_ROWS).collect()]
    length = max(Counter(map(len, sample)).items(), key=lambda found: found[::-1], default=(0, 0))[0]
    middle = centres(np.array([v for v in sample if len(v) == length], float)) if sample else np.zeros((1, 0))

    @F.pandas_udf("int")
    def cell(vector: pd.Series) -> pd.Series:
        v = np.array(vector.tolist(), float).reshape(-1, length)
        return pd.Series(((middle ** 2).sum(axis=1) - 2 * v @ middle.T).argmin(axis=1).astype("int32"))

    placed = materialize(vectors.where(F.size("vector") == length).withColumn("cell", cell("vector")), "whole-vectors")
    blocks, n_blocks = _blocks(placed.drop("is_anchor"), BLOCK_ROWS, "vector-blocks")
    anchors = placed.where("is_anchor").drop("is_anchor")

    def window(low: Column | int, high: Column | int = HIGHEST) -> Column:
        none = F.lit(None).cast("long")
        return F.array(F.struct(none.alias("positive_row"), none.alias("positive_id"),
                                F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high")))

    own = F.col("cell") == F.col("own_cell")
    near = materialize(_best(_search(anchors.withColumn("windows", window(LOWEST)), blocks, n_blocks, positives, True, own),
                             ["anchor_row"], positives), "near-positives")
    # Elsewhere, only scores that reach the last of those found are of interest.
    floors = near.where(F.col("rank") == positives).select(F.col("anchor_row").alias("row_id"), F.col("score").alias("floor"))
    asking = (anchors.join(floors, "row_id", "left")
              .withColumn("windows", window(F.coalesce("floor", F.lit(LOWEST)))).drop("floor"))
    far = _search(asking, blocks, n_blocks, positives, True, ~own)
    chosen = materialize(_best(near.drop("rank").unionByName(far), ["anchor_row"], positives), "positives")
    lowest = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = (chosen.where(F.col("score") >= 0).groupBy(F.col("anchor_row").alias("row_id"))
               .agg(F.collect_list(F.struct(F.col("row_id").alias("positive_row"), F.col("vec_id").alias("positive_id"),
                                            lowest.alias("low"), F.col("score").alias("high"))).alias("windows")))
    found = _search(anchors.join(windows, "row_id"), blocks, n_blocks, negatives, False, F.lit(True))
    ranked = _best(found, ["anchor_row", "positive_row"], negatives)
    names = anchors.select(F.col("row_id").alias("anchor_row"), F.col("vec_id").alias("anchor_id"))
    return ranked.join(names, "anchor_row").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"))
