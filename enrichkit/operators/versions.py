"""Latest-row and versioned-history operators over keyed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the one greatest in ``order``.

    ``max(struct(order..., rest...))`` per key is an aggregate with a
    partial step, so a key with many rows is reduced before the shuffle.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(packed.alias("_last"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in list(order) + rest])
            .select(*df.columns))


def merge_latest(current: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: new keys are inserted and a row is
    replaced only by a later one.  Merging a batch twice changes nothing."""
    return latest_per_key(current.unionByName(batch), key, order)


SEQ_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_neighbour(df: DataFrame, order: Sequence[str], cols: Sequence[str], step: int,
                   prefix: str = "_adj_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the row before
    (``step=-1``) or after (``step=+1``) each row in the total order ``order``.

    No per-key window is used, so no key is ever gathered into one task: the
    rows are range-partitioned and sorted globally (a hot key spreads over
    several partitions), numbered in that order, and written once so every
    reader sees the same numbering.  Inside a partition the neighbour is the
    adjacent number; at a partition edge it comes from a table of partition
    bounds with one row per partition (a size bounded by the partition count,
    so it is broadcast).  The neighbour rows are then fetched by an
    equi-join on the unique row number.  ``order`` must be a total order.
    """
    from enrichkit.config import materialize

    numbered = materialize(df.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id()),
                           "ordered-rows")
    part = F.shiftright(F.col("_seq"), SEQ_BITS)
    bounds = numbered.groupBy(part.alias("_part")).agg(F.min("_seq").alias("_lo"),
                                                       F.max("_seq").alias("_hi"))
    across = Window.orderBy("_part")
    if step < 0:
        edge = bounds.select("_part", F.col("_lo").alias("_edge"),
                             F.lag("_hi").over(across).alias("_jump"))
    else:
        edge = bounds.select("_part", F.col("_hi").alias("_edge"),
                             F.lead("_lo").over(across).alias("_jump"))
    located = numbered.join(F.broadcast(edge), part == F.col("_part"))
    target = F.when(F.col("_seq") == F.col("_edge"), F.col("_jump")).otherwise(F.col("_seq") + step)
    located = located.withColumn("_target", target).drop("_part", "_edge", "_jump")
    other = numbered.select(F.col("_seq").alias("_target"),
                            *[F.col(c).alias(prefix + c) for c in cols])
    return located.join(other, "_target", "left").drop("_target")


def change_versions(df: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str],
                    start: str, valid_from: str = "valid_from",
                    valid_to: str = "valid_to") -> DataFrame:
    """Versioned history (type-2) of ``tracked`` columns per ``key``.

    Rows are ordered per key by ``order`` (which must break all ties).  A
    version starts at a key's first row and wherever a tracked column differs
    from the previous row (NULL equal to NULL).  Each version keeps its first
    row, ``valid_from`` = that row's ``start`` and ``valid_to`` = the next
    version's ``valid_from``.  Neighbours are found with :func:`with_neighbour`,
    so a key holding a large share of the rows is still spread over many tasks.
    """
    full_order = [key, *order]
    prev = with_neighbour(df, full_order, [key, *tracked], -1, "_prev_")
    same = F.col(f"_prev_{key}").eqNullSafe(F.col(key))
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    firsts = prev.where(~same).select(*df.columns)
    nxt = with_neighbour(firsts, full_order, [key, start], +1, "_next_")
    ends = F.when(F.col(f"_next_{key}").eqNullSafe(F.col(key)), F.col(f"_next_{start}"))
    return nxt.select(*df.columns, F.col(start).alias(valid_from), ends.alias(valid_to))
