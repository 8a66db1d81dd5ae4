"""Snapshot sink: a Parquet directory replaced on every run."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _norm(p: str) -> str:
    """One spelling for all of a path's: no local scheme, doubled slashes or dots."""
    scheme, _, rest = p.rpartition("://")
    if not scheme and p.startswith("file:"):
        rest = p[len("file:"):]
    return (f"{scheme}://" if scheme not in ("", "file") else "") + posixpath.normpath(re.sub("^/+", "/", rest))


def _overlaps(a: str, b: str) -> bool:
    a, b = _norm(a), _norm(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def write_snapshot(df: DataFrame, path: str, reads: Iterable[str] = ()) -> None:
    """Replace the Parquet snapshot at ``path`` with ``df``.

    ``reads`` lists the paths the same run reads.  Overwriting one of them
    would delete the input before it is read, so such a target is refused.
    """
    for r in reads:
        if _overlaps(path, r):
            raise ValueError(f"refusing to overwrite {path!r}: the same run reads {r!r}")
    df.write.mode("overwrite").parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run has made below its own new working folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
