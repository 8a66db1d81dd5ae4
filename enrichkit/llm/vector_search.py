"""Exact search for the vectors with the highest inner products, by pairs of cover trees.

Vectors are dealt to cells of vectors close together, and large cells to blocks.
Each query first searches one block of its own cell.  Its k-th score there tells
which other cells can hold a better one, by their centre and radius; only their
blocks are searched as well.

A task builds a cover tree over its block and one over its queries.  A node has
a centre and a radius that covers all its vectors, which bounds the score of any
query below one node with any vector below another.  Pairs of nodes are visited
together, the most promising first, and left out where the bound is below the
worst k-th score that the node's queries have so far.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.llm.inputs import table

SCALE, NEIGHBOURS, QUERY_EVERY = 64, 20, 20
# Vectors of a cell and a block and queries of a group, about; vectors that a leaf holds at most.
CELL_ROWS, BLOCK_ROWS, GROUP_ROWS, LEAF_ROWS = 4_000, 8_000, 2_000, 256
# Cells at most, and the vectors that their centres are chosen from.
MOST_CELLS, SAMPLE_ROWS = 1_024, 8_000
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def slack(size: float) -> float:
    """More than rounding can take from a bound whose parts are up to ``size``."""
    return 1e-9 * size + 1e-6


class Node:
    """Vectors covered by a ball; children are those of half the radius, if there are too many for a leaf."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.rows, self.centre = rows, centre.astype(np.float64)
        self.norm = float(np.linalg.norm(self.centre))
        far = np.sqrt(((points[rows] - self.centre) ** 2).sum(axis=1))
        self.radius = float(far.max())
        self.children: list[Node] = []
        reach = self.radius
        while len(rows) > LEAF_ROWS and self.radius > 0 and len(self.children) < 2:
            reach /= 1.25
            self.children = cover(points, rows, reach)

    def bound(self, other: Node) -> float:
        """No vector of this node has a higher inner product with one of the other."""
        return (float(self.centre @ other.centre) + self.norm * other.radius
                + other.norm * self.radius + self.radius * other.radius
                + slack((self.norm + self.radius) * (other.norm + other.radius)))


def cover(points: np.ndarray, rows: np.ndarray, reach: float) -> list[Node]:
    """Nodes whose centres are more than ``reach`` apart and whose vectors are within it.

    Vectors far from all others would each become a node; once a centre
    gathers fewer than a leaf would hold, the rest is shared out in leaves.
    """
    out = []
    while len(rows):
        centre = points[rows[0]]
        near = ((points[rows] - centre) ** 2).sum(axis=1) <= reach ** 2
        if near.sum() < LEAF_ROWS // 4:
            return out + [Node(points, part, points[part].mean(axis=0))
                          for part in np.array_split(rows, -(-len(rows) // LEAF_ROWS))]
        out.append(Node(points, rows[near], centre))
        rows = rows[~near]
    return out


def search(queries: np.ndarray, points: np.ndarray, own: np.ndarray, k: int,
           floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and rows of the ``k`` best points of each query, the earlier row first among equals.

    ``own`` is the row that a query must not find, or -1.  Scores below a
    query's floor may be missing.  Missing places have row -1.
    """
    size = len(points)
    floors = np.full(len(queries), LOWEST) if floors is None else floors
    q, p = queries.astype(np.float64), points.astype(np.float64)
    largest = float(np.abs(q).max()) * float(np.abs(p).max()) * q.shape[1]
    # Where doubles or 64 bits could lose digits, Python's whole numbers are used.
    plain = largest < 2.0 ** 53 and largest * size < 2.0 ** 62
    none, kind = (LOWEST, np.int64) if plain else (-(1 << 200), object)
    asked, held = (q, p) if plain else (queries.astype(object), points.astype(object))
    # Score and row in one number: higher scores first, then lower rows.
    best = np.full((len(queries), k), none, dtype=kind)
    query_tree, tree = (Node(x, np.arange(len(x)), x.mean(axis=0)) for x in (q, p))
    pending = [(query_tree, tree)]
    while pending:
        group, node = pending.pop()
        last, floor = best[group.rows, -1], floors[group.rows]
        worst = np.maximum(np.where(last > none, last // size, floor), floor).min()
        if max(group.bound(node), LOWEST) < worst:
            continue
        if not group.children and not node.children:
            scores = asked[group.rows] @ held[node.rows].T
            scores = np.rint(scores).astype(np.int64) if plain else np.clip(scores, LOWEST, HIGHEST)
            ranked = scores * size + (size - 1 - node.rows)
            ranked[own[group.rows][:, None] == node.rows] = none
            every = np.concatenate([best[group.rows], ranked], axis=1)
            if plain:
                every = np.partition(every, -k, axis=1)[:, -k:]
            best[group.rows] = np.sort(every, axis=1)[:, ::-1][:, :k]
            continue
        pairs = [(g, n) for g in group.children or [group] for n in node.children or [node]]
        pending += sorted(pairs, key=lambda pair: float(pair[0].centre @ pair[1].centre))
    found = best > none
    return np.where(found, best // size, 0).astype(np.int64), np.where(found, size - 1 - best % size, -1).astype(np.int64)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors as whole numbers, floor(scale * x), without null, empty or unfinished ones.

    Numbers that 64 bits can't hold become the closest that they can.  Rows
    that repeat both id and vector are one row with a number ``n``.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(sound, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id", "vector").agg(F.count("*").cast("int").alias("n")))


def centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` vectors of the sample, each the farthest from those before it."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < most:
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not far.max():
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _visit(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query in each block that it asks: ``query, vec_id, score``.

    A block that many queries ask is sent to several tasks, with a group of them each.
    """
    block = ["length", "cell", "block"]
    groups = asked.groupBy(*block).agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
    asked = asked.join(groups, block).withColumn("grp", F.pmod(F.xxhash64("query"), "groups").cast("int")).drop("groups")
    held = held.join(groups, block).withColumn("grp", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pd.DataFrame(columns=columns)
        # A repeated row can be found as often as it is there, up to k times and the query itself.
        held = held.loc[held.index.repeat(held["n"].clip(upper=k + 1))].sort_values("vec_id", kind="stable")
        points, ids = np.stack(held["vector"]), held["vec_id"].to_numpy()
        place = {}
        for row, key in enumerate(zip(ids.tolist(), map(bytes, points))):
            place.setdefault(key, row)
        questions = np.stack(asked["vector"])
        own = np.array([place.get(key, -1) for key in zip(asked["vec_id"].tolist(), map(bytes, questions))])
        scores, rows = search(questions, points, own, k, asked["floor"].to_numpy())
        query, column = np.nonzero(rows >= 0)
        return pd.DataFrame({"query": asked["query"].to_numpy()[query], "vec_id": ids[rows[query, column]],
                             "score": scores[query, column]}, columns=columns)

    return (asked.groupBy(*block, "grp").cogroup(held.groupBy(*block, "grp"))
            .applyInPandas(find, "query long, vec_id long, score long"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner products with each query, its own row left out.

    Both have ``vec_id, vector, n`` as :func:`whole_vectors` gives them.
    Vectors of another length than the query's don't take part.  Returns
    ``query_id, rank, vec_id, score``, fewer than ``k`` rows if there are fewer
    vectors; equal scores go by the smaller id.  A score that 64 bits can't hold
    counts as the closest number that they can.
    """
    vectors = materialize(vectors, "search-vectors")
    sample = [r.vector for r in vectors.select("vector").orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).collect()]
    usual = max(Counter(map(len, sample)).items(), key=lambda found: found[::-1], default=(0, 0))[0]
    most = min(MOST_CELLS, -(-vectors.count() // CELL_ROWS))
    middle = centres(np.array([v for v in sample if len(v) == usual], float), most) if sample else np.zeros((1, 0))

    @F.pandas_udf("cell int, far double")
    def nearest_cell(rows: pd.Series) -> pd.DataFrame:
        v = np.array(rows.tolist(), float).reshape(-1, usual)
        cell = ((middle ** 2).sum(axis=1) - 2 * v @ middle.T).argmin(axis=1)
        return pd.DataFrame({"cell": cell.astype("int32"), "far": np.sqrt(((v - middle[cell]) ** 2).sum(axis=1))})

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with their cell; vectors of an unusual length have one of their own, -1."""
        rows = rows.withColumn("length", F.size("vector"))
        common = rows.where(F.col("length") == usual).withColumn("at", nearest_cell("vector")).select(*rows.columns, "at.*")
        return common.unionByName(rows.where(F.col("length") != usual).select(
            "*", F.lit(-1).alias("cell"), F.lit(0.0).alias("far")))

    held = materialize(placed(vectors), "search-cells")
    cells = held.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.max("far").alias("far"))
    cells = materialize(cells, "search-radii")
    radius = np.full(len(middle), -np.inf)  # no vector, nothing to find
    for row in cells.where("cell >= 0").collect():  # MOST_CELLS rows at most
        radius[row.cell] = row.far
    blocks = cells.drop("far")
    held = (held.drop("far").join(blocks, ["length", "cell"])
            .withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), "blocks").cast("int")).drop("blocks"))
    asked = materialize(placed(queries).drop("far").withColumn("query", F.monotonically_increasing_id()), "search-queries")

    start = (asked.join(blocks, ["length", "cell"]).withColumn("block", F.pmod(F.xxhash64("query"), "blocks").cast("int"))
             .drop("blocks").withColumn("floor", F.lit(LOWEST)))
    first = materialize(_visit(start, held, k), "search-first")
    floors = first.groupBy("query").agg(F.count("*").alias("found"), F.min("score").alias("floor")).where(F.col("found") >= k)

    @F.pandas_udf("array<int>")
    def cells_in_reach(rows: pd.Series, floor: pd.Series) -> pd.Series:
        v = np.array(rows.tolist(), float).reshape(-1, usual)
        norm = np.sqrt((v ** 2).sum(axis=1))[:, None]
        away = np.sqrt((middle ** 2).sum(axis=1)) + np.maximum(radius, 0)
        most = v @ middle.T + norm * np.where(radius < 0, 0, radius) + slack(norm * away)
        able = (np.maximum(most, LOWEST) >= floor.to_numpy(float)[:, None]) & (radius >= 0)
        return pd.Series([np.flatnonzero(row).astype("int32") for row in able])

    begun = start.select("query", F.col("cell").alias("own_cell"), F.col("block").alias("own_block"))
    known = (asked.join(floors.drop("found"), "query", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
             .join(begun, "query", "left").drop("cell"))
    reached = (known.where(F.col("length") == usual).withColumn("cells", cells_in_reach("vector", "floor"))
               .unionByName(known.where(F.col("length") != usual).withColumn("cells", F.array(F.lit(-1)))))
    further = (reached.withColumn("cell", F.explode("cells")).drop("cells").join(blocks, ["length", "cell"])
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
               .where(~F.coalesce((F.col("cell") == F.col("own_cell")) & (F.col("block") == F.col("own_block")), F.lit(False)))
               .drop("own_cell", "own_block"))
    found = first.unionByName(_visit(materialize(further, "search-further"), held, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    names = asked.select("query", F.col("vec_id").alias("query_id"), F.explode(F.sequence(F.lit(1), F.col("n"))))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names, "query").select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
