"""Top-k operators that stay bounded under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank_col``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own top ``n`` and only those reach the final merge.  The
    rank window then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_distinct_per_group(df: DataFrame, groups: Sequence[str], value: str, k: int,
                             rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Rows of ``df`` whose ``value`` is among the ``k`` largest distinct values of their group.

    Adds ``rank_col``, the dense rank of ``value`` descending within the group.
    A plain dense_rank window would sort a whole group in one task; here the
    distinct values of each group are first spread over ``salt_buckets``
    hash buckets, each bucket keeps its own top ``k``, and only those
    ``k * salt_buckets`` candidates per group are ranked together.  The
    global top ``k`` distinct values are always among the bucket winners.
    """
    pairs = df.select(*groups, value).where(F.col(value).isNotNull()).distinct()
    bucket = F.pmod(F.xxhash64(value), F.lit(salt_buckets))
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.col(value).desc())
    candidates = (pairs.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_bucket", "_r"))
    ranked = (candidates
              .withColumn(rank_col, F.dense_rank().over(
                  Window.partitionBy(*groups).orderBy(F.col(value).desc())))
              .where(F.col(rank_col) <= k))
    return df.join(ranked, [*groups, value], "inner")
