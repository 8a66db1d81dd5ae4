"""Upload notifications: launcher decisions and newly landed data files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.sources.tables import UPLOAD_EVENTS, read_table

TRIGGER_PREFIX = "dir/"
DATA_PREFIX = "src/"


def launch_on_upload(events: DataFrame, prefix: str = TRIGGER_PREFIX) -> DataFrame:
    """Per event_id: status 400 when it lists no records, else 200; triggered
    when the first record's key starts with ``prefix`` exactly as given."""
    one = events.dropDuplicates(["event_id"])
    empty = F.col("records").isNull() | (F.size("records") == 0)
    first_key = F.when(~empty, F.col("records")[0]["object_key"])
    return one.select(
        "event_id", F.when(empty, 400).otherwise(200).cast("int").alias("status"),
        F.when(empty, False).otherwise(F.coalesce(first_key.startswith(prefix), F.lit(False))).alias("triggered"),
        first_key.alias("object_key"))


def new_data_files(events: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Data files created under ``prefix``, from every record of every event."""
    recs = events.select("event_id", F.explode("records").alias("r")).select("event_id", "r.*")
    created = recs.where(F.col("event_name").startswith("ObjectCreated")
                         & F.col("object_key").startswith(prefix)
                         & F.col("bucket").isNotNull())
    return created.groupBy("bucket", "object_key").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.max(F.struct("event_time", "object_size")).getField("object_size").alias("object_size"),
        F.countDistinct("event_id").alias("events"))


def launch_plan(decisions: DataFrame, starting_runs: DataFrame, run_name: str) -> DataFrame:
    """Which triggered events start a refresh run named ``run_name``.

    ``starting_runs`` lists the names of runs currently starting (column
    ``name``).  Every triggered event starts one run, unless a run of the
    same name is already starting, in which case none is started.
    """
    busy = starting_runs.where(F.col("name") == run_name).limit(1).count() > 0
    return decisions.select("event_id", "triggered",
                            (F.col("triggered") & F.lit(not busy)).alias("start"))


def launch_on_upload_job(spark, folder):
    return launch_on_upload(read_table(spark, folder, UPLOAD_EVENTS))


def new_data_files_job(spark, folder):
    return new_data_files(read_table(spark, folder, UPLOAD_EVENTS))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

LAUNCH_ON_UPLOAD_SQL = """
SELECT DISTINCT event_id,
       CAST(CASE WHEN records IS NULL OR len(records) = 0 THEN 400 ELSE 200 END AS INTEGER) AS status,
       CASE WHEN records IS NULL OR len(records) = 0 THEN false
            ELSE coalesce(starts_with(records[1].object_key, 'dir/'), false) END AS triggered,
       CASE WHEN records IS NULL OR len(records) = 0 THEN NULL ELSE records[1].object_key END AS object_key
FROM upload_events
"""

NEW_DATA_FILES_SQL = """
WITH r AS (SELECT event_id, unnest(records) AS r FROM upload_events WHERE records IS NOT NULL),
c AS (SELECT event_id, r.bucket AS bucket, r.object_key AS object_key, r.event_time AS event_time,
             r.object_size AS object_size
      FROM r WHERE starts_with(r.event_name, 'ObjectCreated') AND starts_with(r.object_key, 'src/')
        AND r.bucket IS NOT NULL)
SELECT bucket, object_key, min(event_time) AS first_seen, max(event_time) AS last_seen,
       arg_max(object_size, (event_time, object_size)) AS object_size,
       count(DISTINCT event_id) AS events
FROM c GROUP BY bucket, object_key
"""
