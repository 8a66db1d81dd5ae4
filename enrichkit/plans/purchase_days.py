"""A clean purchase table split by day, kept up from landing files.

Every transaction is there once, through its first delivery, below the UTC day
on which it happened.  A run rewrites only the days for which its files hold
rows; the others keep their files.  All deliveries of a transaction carry the
same time of sale, so they meet on the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.functions.timeparse import utc_date
from enrichkit.operators.aggregates import first_arrival
from enrichkit.sources.stored import commit, commits, last_run, run_folder

NO_DAY = "__HIVE_DEFAULT_PARTITION__"
COLUMNS = ["day", "txn_id", "username", "amount", "txn_time", "landed_at", "batch_key"]


def day_folders(spark: SparkSession, root: str, days: list | None = None) -> list[str]:
    """The current folder of each stored day, or of those in ``days``."""
    done = commits(spark, root)
    if done is None:
        return []
    newest = done.groupBy("day").agg(F.max("run").alias("run")).collect()  # one row per day of the calendar
    return [f"{run_folder(root, 'days', r.run)}/day={r.day or NO_DAY}" for r in newest if days is None or r.day in days]


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    table = spark.read.option("basePath", f"{root.rstrip('/')}/days").parquet(*folders)
    return table.withColumn("day", F.col("day").cast("date")).select(*COLUMNS)


def purchase_table(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """The stored table; with ``days``, only their folders are read."""
    return _read(spark, root, day_folders(spark, root, days))


def merge_purchases(spark: SparkSession, root: str, landed: DataFrame) -> int:
    """Add the rows of newly landed files to the table below ``root``; returns the number of the run.

    Neither the order in which files land nor their grouping into runs matters,
    and landing a file again changes nothing.
    """
    run = last_run(spark, root) + 1
    new = materialize(landed.withColumn("day", utc_date("txn_time")).select(*COLUMNS), "landed-purchases")
    touched = new.select("day").distinct()
    folders = day_folders(spark, root, [r.day for r in touched.collect()])  # days of the calendar
    both = new.unionByName(_read(spark, root, folders)) if folders else new
    merged = first_arrival(both, "txn_id", ["landed_at", "batch_key"])
    # Large days are split over several tasks and files, small ones share a task.
    merged.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(run_folder(root, "days", run))
    commit(touched, root, run)
    return run


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

PURCHASE_TABLE_BY_DAY_SQL = """
SELECT CAST(txn_time AT TIME ZONE 'UTC' AS DATE) AS day, txn_id, username, amount, txn_time, landed_at, batch_key FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, batch_key) AS delivery FROM purchases)
WHERE delivery = 1
"""
