"""Stored tables that run after run adds to, each run seen whole or not at all.

A run writes its data below a folder of its own number and then a commit.
Readers go by the commits alone, so what a broken run left behind is never
read, and the next run takes the same number and replaces it.  Data of earlier
runs stay untouched until a retention rule removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_folder(root: str, table: str, run: int) -> str:
    return f"{root.rstrip('/')}/{table}/run={run}"


def read_if_there(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """A Parquet folder, or None if it doesn't exist.

    Any other trouble is raised: an unreadable table must not pass for an empty one.
    """
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """What committed runs recorded, with their number ``run``; None before the first."""
    return read_if_there(spark, f"{root.rstrip('/')}/commits")


def last_run(spark: SparkSession, root: str, before: int | None = None) -> int:
    """The newest committed run, or the newest below ``before``; -1 if there is none."""
    done = commits(spark, root)
    if done is None:
        return -1
    if before is not None:
        done = done.where(F.col("run") < before)
    newest = done.agg(F.max("run")).first()[0]
    return -1 if newest is None else newest


def commit(record: DataFrame, root: str, run: int) -> None:
    """Make the data of ``run`` visible, with ``record`` as what it notes for later runs."""
    record.coalesce(1).write.mode("overwrite").parquet(run_folder(root, "commits", run))


def replace_table(table: DataFrame, root: str, run: int) -> None:
    """Write a new state of a whole table; readers see the one before until this one is complete."""
    table.write.mode("overwrite").parquet(run_folder(root, "table", run))
    commit(table.sparkSession.range(1).select(F.lit(run).alias("written")), root, run)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete state that :func:`replace_table` wrote."""
    return spark.read.parquet(run_folder(root, "table", last_run(spark, root)))
