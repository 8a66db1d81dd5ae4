"""Jobs over typed transaction records (``purchases``).

Sums are exact decimals; the 32-bit narrowing of the original totals job is
applied only on output.  Re-delivered and replayed rows share a ``txn_id``;
jobs that count each transaction once keep its first arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.numeric import exact_sum, fits_int, truncate_to_int, whole_part
from enrichkit.functions.timeparse import utc_date
from enrichkit.operators.aggregates import first_arrival, sum_by_key
from enrichkit.operators.ranking import top_n
from enrichkit.sources.tables import PURCHASES, read_table

LATE_AFTER_HOURS = 24


def amount_totals(transactions: DataFrame, overflow: str = "wrap") -> DataFrame:
    """Per username (NULL its own group): the exact sum of non-NULL amounts,
    cut toward zero and narrowed to ``INT``.  ``overflow="wrap"`` wraps
    modulo 2^32 silently, as the original job's cast did."""
    sums = sum_by_key(transactions.select("username", "amount"), ["username"], "amount", "_sum")
    return sums.select("username", truncate_to_int("_sum", overflow).alias("total"))


def amount_totals_exact(transactions: DataFrame) -> DataFrame:
    """Exact decimal spend plus an ``INT`` total that is NULL and flagged on overflow."""
    sums = sum_by_key(transactions.select("username", "amount"), ["username"], "amount", "exact_total")
    whole = whole_part(F.col("exact_total"))
    return sums.select("username", "exact_total",
                       F.when(fits_int(whole), whole.cast("int")).alias("total"),
                       (F.col("exact_total").isNotNull() & ~fits_int(whole)).alias("overflow"))


def first_deliveries(transactions: DataFrame) -> DataFrame:
    """One row per txn_id: its copy with the earliest landed_at, ties to the
    smallest batch_key (tied copies are identical)."""
    cols = ["txn_id", "landed_at", "batch_key", "username", "amount", "txn_time"]
    return first_arrival(transactions.select(*cols), "txn_id", ["landed_at", "batch_key"])


def amount_totals_dedup(transactions: DataFrame) -> DataFrame:
    """Per username, spend counting each txn_id once (first arrival)."""
    firsts = first_deliveries(transactions)
    return firsts.groupBy("username").agg(F.count(F.lit(1)).alias("txn_count"),
                                          exact_sum("amount").alias("total"))


def user_spend(transactions: DataFrame) -> DataFrame:
    """Per non-NULL username, the exact total of non-NULL amounts; usernames
    whose amounts are all NULL are left out."""
    return (transactions.where(F.col("username").isNotNull())
            .groupBy("username").agg(exact_sum("amount").alias("total"))
            .where(F.col("total").isNotNull()))


def top_spenders(transactions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` usernames with the highest exact total, rank 1..n."""
    ranked = top_n(user_spend(transactions), [F.col("total").desc(), F.col("username").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "username", "total")


def daily_spend(transactions: DataFrame) -> DataFrame:
    """Per UTC day of txn_time over first deliveries: transactions, buyers, spend."""
    firsts = first_deliveries(transactions).withColumn("day", utc_date("txn_time"))
    per_buyer = firsts.groupBy("day", "username").agg(F.count(F.lit(1)).alias("n"),
                                                     exact_sum("amount").alias("t"))
    return per_buyer.groupBy("day").agg(F.sum("n").alias("txn_count"),
                                        F.count("username").alias("buyers"),
                                        F.sum("t").cast("decimal(28,2)").alias("total"))


def _is_late(hours: int = LATE_AFTER_HOURS):
    return (F.unix_micros("landed_at") - F.unix_micros("txn_time")) > F.lit(hours * 3_600_000_000)


def late_transactions(transactions: DataFrame) -> DataFrame:
    """Distinct (txn_id, batch_key) records landed more than a day after they happened."""
    late = transactions.where(_is_late()).dropDuplicates(["txn_id", "batch_key"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("txn_time")) / F.lit(3_600_000_000.0)
    return late.select("txn_id", "batch_key", "username", "amount", "txn_time", "landed_at",
                       delay.cast("double").alias("delay_hours"))


def transactions_by_file(transactions: DataFrame) -> DataFrame:
    """Per landed file (batch_key): rows, distinct ids, spend, landing times, late rows.

    Aggregated per (file, txn_id) and then per file, so the distinct id count
    needs no copy of the rows.
    """
    per_id = transactions.groupBy("batch_key", "txn_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("t"),
        F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"),
        F.count(F.when(_is_late(), 1)).alias("late"))
    return per_id.groupBy("batch_key").agg(
        F.sum("n").alias("rows"), F.count("txn_id").alias("txn_ids"),
        F.sum("t").cast("decimal(28,2)").alias("total"), F.min("lo").alias("first_landed"),
        F.max("hi").alias("last_landed"), F.sum("late").alias("late_rows"))


def spend_quantiles(transactions: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-user total spend (rank error about 1/accuracy).

    ``percentile_approx`` merges Greenwald-Khanna summaries built per
    partition, so no task ever sees more than its own users.
    """
    totals = user_spend(transactions).select(F.col("total").cast("double").alias("t"))
    est = totals.agg(F.percentile_approx("t", list(qs), accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n"))
    exploded = est.where(F.col("n") > 0).select(
        F.posexplode(F.col("v")).alias("i", "value"))
    qcol = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
    return exploded.select(qcol.alias("q"), F.col("value").cast("double").alias("value"))


def spend_distribution(transactions: DataFrame) -> DataFrame:
    """Users and summed spend per order of magnitude of per-user total spend.

    Bucket -1 is below 0, 0 is [0, 1), k >= 1 is [10^(k-1), 10^k).
    The bucket is the number of digits of the whole part, computed exactly.
    """
    totals = user_spend(transactions)
    whole = F.floor(F.col("total"))
    digits = F.length(whole.cast("decimal(38,0)").cast("string"))
    bucket = (F.when(F.col("total") < 0, F.lit(-1))
              .when(F.col("total") < 1, F.lit(0))
              .otherwise(digits)).cast("int")
    return totals.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("total").cast("decimal(28,2)").alias("spend"))


def read_transactions(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Transactions from Parquet (schema from the files) or from typed CSV /
    JSON-lines files read with the fixed transaction schema."""
    from enrichkit.sources import files
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return files.scan_csv(spark, path)
    if fmt == "json":
        return files.scan_json(spark, path)
    raise ValueError(f"unknown transaction format {fmt!r}")


def amount_totals_snapshot(spark, path: str, out_path: str, fmt: str = "parquet") -> None:
    """Compute per-user totals from the transactions at ``path`` and write the totals snapshot."""
    from enrichkit.sources.snapshot import write_snapshot
    write_snapshot(amount_totals(read_transactions(spark, path, fmt)), out_path, reads=[path])


def amount_totals_from_folder(spark, landing: str) -> DataFrame:
    """Per-user totals of all transaction files below ``landing``, told apart by ``.csv`` and ``.json``."""
    from enrichkit.sources import files
    found = {"recursiveFileLookup": "true"}
    rows = files.scan_csv(spark, landing, pathGlobFilter="*.csv", **found).unionByName(
        files.scan_json(spark, landing, pathGlobFilter="*.json", **found))
    return amount_totals(rows)


def _purchases(spark, folder):
    return read_table(spark, folder, PURCHASES)


def amount_totals_job(spark, folder):
    return amount_totals(_purchases(spark, folder))


def amount_totals_exact_job(spark, folder):
    return amount_totals_exact(_purchases(spark, folder))


def amount_totals_dedup_job(spark, folder):
    return amount_totals_dedup(_purchases(spark, folder))


def top_spenders_job(spark, folder):
    return top_spenders(_purchases(spark, folder))


def daily_spend_job(spark, folder):
    return daily_spend(_purchases(spark, folder))


def late_transactions_job(spark, folder):
    return late_transactions(_purchases(spark, folder))


def transactions_by_file_job(spark, folder):
    return transactions_by_file(_purchases(spark, folder))


def spend_quantiles_job(spark, folder):
    return spend_quantiles(_purchases(spark, folder))


def spend_distribution_job(spark, folder):
    return spend_distribution(_purchases(spark, folder))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

_WRAP = ("CAST(CASE WHEN (((w % 4294967296) + 4294967296) % 4294967296) >= 2147483648 "
         "THEN (((w % 4294967296) + 4294967296) % 4294967296) - 4294967296 "
         "ELSE (((w % 4294967296) + 4294967296) % 4294967296) END AS INTEGER)")

AMOUNT_TOTALS_SQL = f"""
SELECT username, {_WRAP} AS total
FROM (SELECT username, CAST(trunc(sum(amount)) AS HUGEINT) AS w FROM purchases GROUP BY username)
"""

AMOUNT_TOTALS_EXACT_SQL = """
SELECT username, exact_total,
       CASE WHEN trunc(exact_total) BETWEEN -2147483648 AND 2147483647
            THEN CAST(trunc(exact_total) AS INTEGER) END AS total,
       exact_total IS NOT NULL AND trunc(exact_total) NOT BETWEEN -2147483648 AND 2147483647 AS overflow
FROM (SELECT username, CAST(sum(amount) AS DECIMAL(28,2)) AS exact_total FROM purchases GROUP BY username)
"""

FIRST_DELIVERIES_CTE = """
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, batch_key) AS rn
    FROM purchases) WHERE rn = 1)
"""

AMOUNT_TOTALS_DEDUP_SQL = f"""
WITH {FIRST_DELIVERIES_CTE}
SELECT username, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM firsts GROUP BY username
"""

TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, username) AS INTEGER) AS rank, username, total
FROM (SELECT username, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM purchases
      WHERE username IS NOT NULL GROUP BY username HAVING sum(amount) IS NOT NULL)
ORDER BY total DESC, username LIMIT 100
"""

DAILY_SPEND_SQL = f"""
WITH {FIRST_DELIVERIES_CTE}
SELECT CAST(timezone('UTC', txn_time) AS DATE) AS day, count(*) AS txn_count,
       count(DISTINCT username) AS buyers, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM firsts GROUP BY 1
"""

LATE_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (txn_id, batch_key) txn_id, batch_key, username, amount, txn_time, landed_at,
       (epoch_us(landed_at) - epoch_us(txn_time)) / 3600000000.0 AS delay_hours
FROM purchases WHERE epoch_us(landed_at) - epoch_us(txn_time) > 86400000000
"""

TRANSACTIONS_BY_FILE_SQL = """
SELECT batch_key, count(*) AS rows, count(DISTINCT txn_id) AS txn_ids,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(txn_time) > 86400000000) AS late_rows
FROM purchases GROUP BY batch_key
"""

SPEND_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN total < 0 THEN -1 WHEN total < 1 THEN 0
            ELSE length(CAST(CAST(floor(total) AS HUGEINT) AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS users, CAST(sum(total) AS DECIMAL(28,2)) AS spend
FROM (SELECT username, sum(amount) AS total FROM purchases WHERE username IS NOT NULL
      GROUP BY username HAVING sum(amount) IS NOT NULL)
GROUP BY 1
"""
