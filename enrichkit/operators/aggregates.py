"""Keyed aggregates.

All of them are plain ``groupBy().agg()`` plans: Spark aggregates each input
partition before the shuffle, so a hot key (one user holding a third of
the rows) is reduced to one partial row per partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.numeric import exact_sum


def count_by_key(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Per key, the number of non-NULL ``column`` values, repeats included.

    A NULL key forms its own group; a key whose values are all NULL gets 0.
    """
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def sum_by_key(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Per key, the exact sum of non-NULL values (NULL when all are NULL)."""
    return df.groupBy(*keys).agg(exact_sum(column).alias(alias))


def first_arrival(df: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Keep one copy per ``id_col``: the one smallest in ``order``.

    Implemented as ``min(struct(order..., rest...))`` per id, an aggregate
    with a map-side partial step, so many copies of one id collapse before
    the shuffle.  Copies tied on ``order`` must be identical (any may win).
    """
    rest = [c for c in df.columns if c != id_col and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    return (df.groupBy(id_col).agg(packed.alias("_first"))
            .select(id_col, *[F.col(f"_first.{c}").alias(c) for c in order + list(rest)])
            .select(*df.columns))
