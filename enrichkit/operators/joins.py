"""Equi-joins used to enrich a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def left_enrich(base: DataFrame, lookups: Sequence[DataFrame], on: str) -> DataFrame:
    """Left outer equi-join ``base`` with each lookup in order on column ``on``.

    The key appears once, as the first column.  NULL keys never match,
    unmatched rows get NULLs, matching is exact (case-sensitive).  No join
    strategy is forced: lookups are per-key aggregates that grow with the
    number of users, so the planner (and AQE at run time, from measured
    sizes) picks broadcast or sort-merge.
    """
    out = base
    for lookup in lookups:
        out = out.join(lookup, [on], "left")
    return out
