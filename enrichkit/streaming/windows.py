"""Hourly spend windows over arriving transaction files, with a late-row side output.

Windows are one-hour tumbling windows of ``txn_time`` aligned to UTC hours.
A row is on time when its ``landed_at`` is at most its window's end plus
the allowed lateness, else late -- a rule on the row itself, so the result
never depends on how files are batched.  Each micro-batch writes, under its
batch id:

* ``partials`` -- per window, this batch's on-time rows, their exact spend,
  its late rows and its greatest ``landed_at``;
* ``late``     -- the late rows themselves (the side output);
* ``closed``   -- windows that closed in this batch with their on-time figures.
  A window closes once input has landed past its end plus the lateness.  Files
  that arrive out of order can still bring on-time rows after that; the window
  is then emitted again, and :func:`closed_windows` reads the latest figures.

Window bookkeeping is a few rows per hour of data, so reading the earlier
partials to finalise closing windows stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.functions.numeric import exact_sum
from enrichkit.sources.stored import read_if_there
from enrichkit.streaming.common import PURCHASE_SCHEMA, batch_folder, read_landing, start

HOUR_MICROS = 3_600_000_000


def _with_window(rows: DataFrame, lateness_hours: int) -> DataFrame:
    start_us = F.floor(F.unix_micros("txn_time") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS)
    end_us = start_us + F.lit(HOUR_MICROS)
    return rows.select(
        "*", F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(end_us).alias("window_end"),
        (F.unix_micros("landed_at") <= end_us + F.lit(lateness_hours * HOUR_MICROS)).alias("on_time"))


def _read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All per-batch outputs below ``root``; empty before the first batch wrote any."""
    found = read_if_there(spark, root, recursiveFileLookup="true")
    return spark.createDataFrame([], schema) if found is None else found


PARTIALS = ("window_start timestamp, window_end timestamp, rows long, total decimal(28,2), "
            "late long, max_landed timestamp, batch_id long")
CLOSED = "window_start timestamp, window_end timestamp, on_time_rows long, total decimal(28,2), batch_id long"


def hourly_spend_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        lateness_hours: int = 6, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = (read_landing(spark, landing, PURCHASE_SCHEMA, max_files_per_trigger)
            .where(F.col("txn_time").isNotNull()))
    root = output.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = _with_window(batch, lateness_hours).persist()
        try:
            (tagged.where(~F.col("on_time")).drop("on_time")
             .write.mode("overwrite").parquet(batch_folder(f"{root}/late", batch_id)))
            on_time = F.col("on_time")
            (tagged.groupBy("window_start", "window_end")
             .agg(F.count(F.when(on_time, 1)).alias("rows"),
                  exact_sum(F.when(on_time, F.col("amount"))).alias("total"),
                  F.count(F.when(~on_time, 1)).alias("late"),
                  F.max("landed_at").alias("max_landed"))
             .withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").parquet(batch_folder(f"{root}/partials", batch_id)))
        finally:
            tagged.unpersist()
        _emit_closed(spark, root, batch_id, lateness_hours)

    return start(rows.writeStream.foreachBatch(process), checkpoint, available_now)


def _emit_closed(spark: SparkSession, root: str, batch_id: int, lateness_hours: int) -> None:
    partials = _read_all(spark, f"{root}/partials", PARTIALS).where(F.col("batch_id") <= batch_id)
    landed = F.unix_micros("max_landed")
    marks = partials.agg(F.max(F.when(F.col("batch_id") < batch_id, landed)).alias("before"),
                         F.max(landed).alias("now")).first()
    before, now = marks["before"], marks["now"]
    if now is None:
        return
    # A window closes once input landed past its end plus the lateness.  The
    # test is on window_end itself against constants, so it reaches the scan.
    lateness = lateness_hours * HOUR_MICROS
    ended = lambda landed_us: F.col("window_end") < F.timestamp_micros(F.lit(landed_us - lateness))
    # Filter before aggregating: only windows closing now are read past the
    # Parquet statistics, however long the stream has been running.
    changed = partials.where(ended(now) if before is None else ended(now) & ~ended(before))
    if before is not None:
        added = partials.where(ended(before) & (F.col("batch_id") == batch_id) & (F.col("rows") > 0))
        changed = changed.unionByName(partials.where(ended(before)).join(added.select("window_end"), "window_end", "left_semi"))
    done = (changed.groupBy("window_start", "window_end")
            .agg(F.sum("rows").alias("on_time_rows"), F.sum("total").cast("decimal(28,2)").alias("total"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))
    done.write.mode("overwrite").parquet(batch_folder(f"{root}/closed", batch_id))


def closed_windows(spark: SparkSession, output: str) -> DataFrame:
    """Windows that have closed, each with the figures that were emitted last."""
    emitted = _read_all(spark, f"{output.rstrip('/')}/closed", CLOSED)
    latest = F.max_by(F.struct("on_time_rows", "total"), "batch_id").alias("latest")
    return emitted.groupBy("window_start", "window_end").agg(latest).select("window_start", "window_end", "latest.*")


def hourly_spend_result(spark: SparkSession, output: str) -> DataFrame:
    """Per window: on-time rows and spend, and late rows, from everything processed so far."""
    partials = _read_all(spark, f"{output.rstrip('/')}/partials", PARTIALS)
    per_window = partials.groupBy("window_start", "window_end").agg(
        F.sum("rows").cast("long").alias("on_time_rows"),
        F.sum("total").cast("decimal(28,2)").alias("total"),
        F.sum("late").cast("long").alias("late_rows"))
    return per_window.select("window_start", "window_end", "on_time_rows", "total", "late_rows")


# Reference SQL (DuckDB) of the final result over the whole purchases table.
HOURLY_SPEND_SQL = """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) FILTER (WHERE on_time) AS on_time_rows,
       CAST(sum(amount) FILTER (WHERE on_time) AS DECIMAL(28,2)) AS total,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM (SELECT amount, ws, epoch_us(landed_at) <= ws + 3600000000 + 6 * 3600000000 AS on_time
      FROM (SELECT *, CAST(floor(epoch_us(txn_time) / 3600000000) AS BIGINT) * 3600000000 AS ws
            FROM purchases WHERE txn_time IS NOT NULL))
GROUP BY ws
"""
