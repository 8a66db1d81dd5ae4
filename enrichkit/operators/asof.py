"""Join each row to the last earlier row of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def join_last_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                     order: Sequence[str], carry: Sequence[str], span_micros: int = HOUR_MICROS) -> DataFrame:
    """``left`` with the ``carry`` columns of the last ``right`` row at or before each row's time.

    Rows match on an equal, non-NULL ``key``.  Of several right rows at one
    time the greatest in ``order`` counts.  Left rows without a match keep NULLs;
    a NULL time matches nothing.

    Time is cut into spans of ``span_micros``, and a key's rows of one span are
    sorted together, never all rows of a key, so a key that holds a large share
    of the rows spreads over as many tasks as it has spans.  Each span starts
    with the last right row of the spans before it.  Those rows are found from
    one row per key and span.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    span = lambda c: F.floor(micros(c) / F.lit(span_micros)).alias("span")
    state = F.struct(micros(right_time).alias("at"), F.struct(*order).alias("order"), F.struct(*carry).alias("carry"))
    states = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
              .select(F.col(key).alias("key"), span(right_time), state.alias("state")))
    rows = left.select(F.col(key).alias("key"), span(left_time), micros(left_time).alias("at"), F.struct("*").alias("row"))

    # The last state of each span, and spans that only left rows need one for.
    ends = (states.select("key", "span", "state")
            .unionByName(rows.where(F.col("key").isNotNull()).select("key", "span"), allowMissingColumns=True)
            .groupBy("key", "span").agg(F.max("state").alias("state")))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("key", "span", F.last("state", ignorenulls=True).over(before).alias("state")).where("state is not null")

    events = (states.unionByName(starts)
              .select("key", "span", F.col("state.at").alias("at"), "state")
              .unionByName(rows, allowMissingColumns=True))
    # At equal times, states come before the rows that they hold for.
    within = (Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull(), "state")
              .rowsBetween(Window.unboundedPreceding, 0))
    found = events.select("row", F.last("state", ignorenulls=True).over(within).alias("found")).where("row is not null")
    return found.select("row.*", *[F.col(f"found.carry.{c}").alias(c) for c in carry])
