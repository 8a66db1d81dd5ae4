"""enrichkit: customer enrichment on Spark.

Builds an enriched customer table from four kinds of raw input -- a
warehouse table of site visits, transaction files (typed Parquet or raw
CSV / JSON lines), JSON bodies returned by a random-profile web API and
object-store upload notifications -- and a family of audit, quality and
reporting jobs around it.  Every job is a function over DataFrames that
runs on the caller's SparkSession; nothing is collected to the driver.

Sub-packages:

* ``sources``   -- scans and sinks (Parquet, CSV/JSON lines, JDBC warehouse,
                   HTTP fetches, snapshot writer).
* ``functions`` -- Column expressions (join-key normalisation, 32-bit
                   narrowing, strict JSON checks, timestamp parsing).
* ``operators`` -- reusable DataFrame operators (nested flattening, keyed
                   aggregates, first-arrival de-duplication, top-k,
                   connected components, versioned history).
* ``plans``     -- the batch jobs, one function per job.
* ``streaming`` -- Structured Streaming jobs that keep results current as
                   files land.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
