from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("txn_time", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_key", T.StringType()),
])

VISIT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("visited_at", T.TimestampType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])


def read_landing(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land below ``path`` (nested folders included).

    The schema is fixed up front; the stream never infers one.  Only files
    below ``path`` are watched, so other prefixes of the same bucket are
    ignored.
    """
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on replay is idempotent.

    Readers open the parent with ``recursiveFileLookup`` and carry the batch
    id as a column, so the folder name is not parsed as a partition.
    """
    return f"{root.rstrip('/')}/b{batch_id:012d}"


def start(df_writer, checkpoint: str, available_now: bool = True):
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
