"""Running per-user counters over arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.functions.numeric import exact_sum
from enrichkit.operators.versions import latest_per_key
from enrichkit.sources.stored import replace_table
from enrichkit.streaming.common import (PURCHASE_SCHEMA, VISIT_SCHEMA, batch_folder, read_landing,
                                        start)


def site_counts_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-user site counts kept in streaming state; after every
    micro-batch a new state of the counts is written below ``output``, to be read
    with :func:`enrichkit.sources.stored.current_table`."""
    rows = read_landing(spark, landing, VISIT_SCHEMA, max_files_per_trigger)
    counts = rows.groupBy("username").agg(F.count("site").alias("cnt"))

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output, batch_id)

    return start(counts.writeStream.outputMode("complete").foreachBatch(rewrite),
                 checkpoint, available_now)


def transactions_dedup_stream(spark: SparkSession, landing: str, log: str, checkpoint: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Remember the first delivery of every txn_id across batches and restarts.

    The state is a native aggregate per txn_id holding the smallest
    (landed_at, batch_key) copy seen so far, so later re-deliveries never
    displace it and an earlier copy arriving late still wins.  Each batch
    appends the txn_ids it touched, with their current first copy, to
    ``log`` under its batch id.  :func:`dedup_totals` turns the log into
    per-user spend.
    """
    rows = read_landing(spark, landing, PURCHASE_SCHEMA, max_files_per_trigger)
    firsts = rows.groupBy("txn_id").agg(
        F.min(F.struct("landed_at", "batch_key", "username", "amount")).alias("first"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.select("txn_id", "first.*").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(batch_folder(log, batch_id)))

    return start(firsts.writeStream.outputMode("update").foreachBatch(append), checkpoint, available_now)


def dedup_totals(spark: SparkSession, log: str) -> DataFrame:
    """Per-user spend from the first-delivery log: txn_count and exact total."""
    entries = spark.read.option("recursiveFileLookup", "true").parquet(log)
    current = latest_per_key(entries, "txn_id", ["batch_id"])
    return current.groupBy("username").agg(F.count(F.lit(1)).alias("txn_count"),
                                           exact_sum("amount").alias("total"))
