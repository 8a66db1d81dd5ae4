"""Keep the final customer table current as transaction files land.

Running per-user sums are a native streaming aggregate whose state lives
in the checkpoint; sums stay exact decimals and are narrowed to 32 bits
only when the final table is written.  After each micro-batch a new state
of the final table is written from the current sums and the (static) profiles
and site counts; read it with :func:`enrichkit.sources.stored.current_table`.  Every row of every new file counts once; a file read
before a restart is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from enrichkit.functions.numeric import exact_sum, truncate_to_int
from enrichkit.plans.customers import final_customers
from enrichkit.plans.uploads import DATA_PREFIX
from enrichkit.sources.stored import replace_table
from enrichkit.streaming.common import PURCHASE_SCHEMA, read_landing, start


def refresh_on_arrival(spark: SparkSession, bucket: str, profiles: DataFrame, counts: DataFrame,
                       output: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       keep_count: bool = False, schema=PURCHASE_SCHEMA,
                       prefix: str = DATA_PREFIX) -> StreamingQuery:
    """Start the refresh stream over transaction files landing in ``bucket``.

    Only files below ``prefix`` (the transaction landing prefix, ``src/``)
    are watched; other prefixes of the bucket are ignored.  ``profiles`` and
    ``counts`` are the profile and site-count snapshots to join; ``schema``
    is the fixed layout of the landed files (``username`` and ``amount`` are
    the columns used).
    """
    rows = read_landing(spark, f"{bucket.rstrip('/')}/{prefix.strip('/')}", schema,
                        max_files_per_trigger)
    sums = rows.groupBy("username").agg(exact_sum("amount").alias("exact_total"))

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("username", truncate_to_int("exact_total", "wrap").alias("total"))
        final = final_customers(profiles, counts, totals, keep_count=keep_count)
        replace_table(final, output, batch_id)

    writer = sums.writeStream.outputMode("complete").foreachBatch(rewrite)
    return start(writer, checkpoint, available_now)
