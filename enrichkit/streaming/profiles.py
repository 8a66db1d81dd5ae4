"""Flatten API bodies into profile rows continuously as fetched bodies land.

Each micro-batch parses its bodies once and writes, under its batch id,
the flat profile rows (with their ``response_id``) and a quarantine of the
bodies that are not one valid JSON object.  A replayed batch rewrites only
its own folders, so every response contributes exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.plans.layout import PROFILE_COLUMNS
from enrichkit.plans.profile_store import merge_bodies
from enrichkit.plans.profiles import flatten_profiles, parse_bodies
from enrichkit.streaming.common import RESPONSE_SCHEMA, batch_folder, read_landing, start


def profile_stream_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    bodies = read_landing(spark, landing, RESPONSE_SCHEMA, max_files_per_trigger)
    root = output.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_bodies(batch, keep=["response_id", "http_status", "body"]).persist()
        try:
            rows = flatten_profiles(parsed, carry=["response_id"])
            rows.write.mode("overwrite").parquet(batch_folder(f"{root}/profiles", batch_id))
            (parsed.where(~F.col("valid")).select("response_id", "http_status", "body")
             .write.mode("overwrite").parquet(batch_folder(f"{root}/quarantine", batch_id)))
        finally:
            parsed.unpersist()

    return start(bodies.writeStream.foreachBatch(process), checkpoint, available_now)


def ingested_profiles(spark: SparkSession, output: str) -> DataFrame:
    """All profile rows appended so far, with their response_id."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{output.rstrip('/')}/profiles")
    return rows.select(*PROFILE_COLUMNS, "response_id")


def _reference_sql() -> str:
    from enrichkit.plans.profiles import PROFILE_ROWS_CTE
    return f"""
WITH {PROFILE_ROWS_CTE}
SELECT {', '.join(PROFILE_COLUMNS)}, response_id FROM profile_rows
"""


# Reference SQL (DuckDB) of the final result over the whole api_responses table.
PROFILE_STREAM_INGEST_SQL = _reference_sql()


def profile_tables_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current-profile table and the profile history below ``root`` up to date as bodies land.

    Bodies must land in the order of their fetch.  Each micro-batch is one
    merge of :mod:`enrichkit.plans.profile_store` under the batch's number, so
    readers see both tables change together, and a replayed batch replaces
    only what it wrote before.
    """
    bodies = read_landing(spark, landing, RESPONSE_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_bodies(spark, root, batch, batch_id)

    return start(bodies.writeStream.foreachBatch(merge), checkpoint, available_now)
