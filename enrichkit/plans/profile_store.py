"""The current profiles and their history as stored tables, kept up from newly fetched bodies.

A merge reads the new bodies, the current profiles and the open versions, never
earlier bodies or versions that are already closed.  It writes the new current
profiles, the open versions and the versions that it closed.  Bodies are merged
in the order of their fetch time and id; those at or before the last one merged
count as merged, so merging a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.operators.versions import change_versions, latest_per_key
from enrichkit.plans.layout import INTEGER_LEAVES, PROFILE_COLUMNS
from enrichkit.plans.profiles import (FETCH_ORDER, PROFILE_HISTORY_SQL, PROFILE_UPSERT_SQL, TRACKED, flatten_profiles,
                                      parse_bodies)
from enrichkit.sources.stored import commit, commits, last_run, run_folder

HISTORY_COLUMNS = ["username", "valid_from", "valid_to", *[c for c in PROFILE_COLUMNS if c != "username"]]
TABLE_COLUMNS = ["table_name", *HISTORY_COLUMNS[:3], "response_id", "fetched_at", *HISTORY_COLUMNS[3:]]

TYPES = {"valid_from": "timestamp", "valid_to": "timestamp", **dict.fromkeys(INTEGER_LEAVES, "long")}
VERSIONS = ", ".join([*(f"{c} {TYPES.get(c, 'string')}" for c in HISTORY_COLUMNS),
                      "response_id long, position int, run int, open boolean"])


def _versions(spark: SparkSession, path: str) -> DataFrame:
    """Stored versions; the schema is given, since a run without any leaves no file to take it from."""
    return spark.read.schema(VERSIONS).parquet(path)


def merge_bodies(spark: SparkSession, root: str, responses: DataFrame, run: int | None = None) -> int:
    """Merge a batch of API responses into the tables below ``root``; returns the number of the run.

    Bodies that aren't one valid JSON object go to a quarantine with their id.
    A stream gives its batch id as ``run``, so that a replayed batch replaces
    what it wrote before.
    """
    last = last_run(spark, root, run)
    run = last + 1 if run is None else run
    place = F.struct("fetched_at", "response_id")
    merged = None
    if last >= 0:
        merged = commits(spark, root).where(F.col("run") < run).agg(F.max(place).alias("p")).first().p
    fresh = responses if merged is None else responses.where(
        place > F.struct(F.lit(merged.fetched_at).alias("fetched_at"), F.lit(merged.response_id).cast("long").alias("response_id")))
    parsed = materialize(parse_bodies(fresh, keep=["response_id", "fetched_at", "http_status", "body"]), "parsed-bodies")
    (parsed.where(~F.col("valid")).select("response_id", "http_status", "fetched_at", "body")
     .write.mode("overwrite").parquet(run_folder(root, "quarantine", run)))

    rows = (flatten_profiles(parsed, carry=["response_id", "fetched_at"], position="position")
            .where(F.col("username").isNotNull()))
    current, open_versions = rows, rows
    if last >= 0:
        current = spark.read.parquet(run_folder(root, "current", last)).unionByName(rows)
        # The first row of an open version stands for all its rows, which have the same details.
        open_versions = (_versions(spark, run_folder(root, "history", last)).where("open")
                         .withColumn("fetched_at", F.col("valid_from")).select(*rows.columns).unionByName(rows))
    latest_per_key(current, "username", FETCH_ORDER).write.mode("overwrite").parquet(run_folder(root, "current", run))
    versions = change_versions(open_versions, "username", FETCH_ORDER, TRACKED, start="fetched_at").drop("fetched_at")
    (versions.withColumn("open", F.col("valid_to").isNull())
     .write.mode("overwrite").partitionBy("open").parquet(run_folder(root, "history", run)))
    # What was merged before stays merged when a batch holds nothing new.
    commit(parsed.agg(F.max(place).alias("p")).select(F.lit(run).alias("merge"), "p.*"), root, run)
    return run


def stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The newest profile of every username."""
    return spark.read.parquet(run_folder(root, "current", last_run(spark, root))).select(
        *PROFILE_COLUMNS, "response_id", "fetched_at")


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version: those closed by any run, and those that the last run left open."""
    last = last_run(spark, root)
    versions = _versions(spark, f"{root.rstrip('/')}/history").where(F.col("run") <= last)
    return versions.where(~F.col("open") | (F.col("run") == last)).select(*HISTORY_COLUMNS)


def stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both tables in one, told apart by ``table_name``: ``current`` or ``history``."""
    both = (stored_profiles(spark, root).withColumn("table_name", F.lit("current"))
            .unionByName(stored_history(spark, root).withColumn("table_name", F.lit("history")), allowMissingColumns=True))
    return both.select(*TABLE_COLUMNS)


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

_DETAILS = ", ".join(HISTORY_COLUMNS[3:])
PROFILE_TABLES_SQL = f"""
SELECT 'current' AS table_name, username, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
       response_id, fetched_at, {_DETAILS} FROM ({PROFILE_UPSERT_SQL})
UNION ALL
SELECT 'history', username, valid_from, valid_to, NULL, NULL, {_DETAILS} FROM ({PROFILE_HISTORY_SQL})
"""
