"""Streaming jobs over files a test lands itself, in slices with restarts between."""

from decimal import Decimal

from pyspark.sql import functions as F

from enrichkit.plans.spend import amount_totals_dedup
from enrichkit.plans.visits import site_counts
from enrichkit.sources.stored import current_table
from enrichkit.streaming import counters, refresh, windows
from enrichkit.streaming.common import PURCHASE_SCHEMA, VISIT_SCHEMA
from tests.helpers import rows


def _purchases(spark):
    # (txn_id, username, amount, txn_time, landed_at, batch_key): replays and copies made up for the test
    data = [
        (1, "ann", "10.50", "2026-01-01 10:05:00", "2026-01-01 10:30:00", "src/a"),
        (2, "bob", "5.00", "2026-01-01 10:10:00", "2026-01-01 10:30:00", "src/a"),
        (2, "bob", "5.00", "2026-01-01 10:10:00", "2026-01-01 10:30:00", "src/a"),
        (3, "ann", None, "2026-01-01 11:00:00", "2026-01-01 12:00:00", "src/b"),
        (1, "ann", "10.50", "2026-01-01 10:05:00", "2026-01-03 09:00:00", "src/c"),
        (4, None, "1.25", "2026-01-01 08:00:00", "2026-01-02 09:00:00", "src/c"),
        (5, "cy", "-2.00", "2026-01-02 09:30:00", "2026-01-03 09:00:00", "src/c"),
    ]
    df = spark.createDataFrame(
        [(i, u, Decimal(a) if a else None, t, l, k) for i, u, a, t, l, k in data],
        "txn_id long, username string, amount decimal(18,2), txn_time string, landed_at string, batch_key string")
    return df.select("txn_id", "username", "amount", F.to_timestamp("txn_time").alias("txn_time"),
                     F.to_timestamp("landed_at").alias("landed_at"), "batch_key")


def _land(df, root, keys):
    df.where(F.col("batch_key").isin(keys)).coalesce(1).write.mode("append").parquet(root)


def test_dedup_stream_equals_batch_across_restarts(spark, scratch):
    df = _purchases(spark)
    land, log, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ckpt"
    for keys in (["src/a"], ["src/b"], ["src/c"], []):
        if keys:
            _land(df, land, keys)
        counters.transactions_dedup_stream(spark, land, log, ckpt).awaitTermination()
    got = rows(counters.dedup_totals(spark, log))
    assert got == rows(amount_totals_dedup(df))


def test_site_counts_stream(spark, scratch):
    visits = spark.createDataFrame(
        [(1, "ann", "a", "2026-01-01 00:00:00"), (2, "ann", None, "2026-01-02 00:00:00"),
         (2, "ann", None, "2026-01-02 00:00:00"), (3, None, "b", "2026-01-03 00:00:00")],
        "visit_id long, username string, site string, t string").select(
        "visit_id", "username", "site", F.to_timestamp("t").alias("visited_at"))
    land, out, ckpt = f"{scratch}/v", f"{scratch}/out", f"{scratch}/ckpt"
    for day in ("2026-01-01", "2026-01-02", "2026-01-03"):
        visits.where(F.to_date("visited_at") == day).write.mode("append").parquet(land)
        counters.site_counts_stream(spark, land, out, ckpt).awaitTermination()
    assert rows(current_table(spark, out)) == rows(site_counts(visits))
    assert VISIT_SCHEMA.fieldNames() == visits.columns


def test_refresh_ignores_other_prefixes(spark, scratch):
    df = _purchases(spark)
    profiles = spark.createDataFrame([("ann1", "US"), ("bob", "GB"), ("zed9", "US")],
                                     "username string, nationality string")
    from enrichkit.plans.layout import PROFILE_COLUMNS
    for c in PROFILE_COLUMNS:
        if c not in profiles.columns:
            profiles = profiles.withColumn(c, F.lit(None).cast("bigint" if c in ("dob", "registered") else "string"))
    profiles = profiles.select(*PROFILE_COLUMNS)
    counts = spark.createDataFrame([("ann", 3)], "username string, cnt long")
    bucket = f"{scratch}/bucket"
    df.write.parquet(f"{bucket}/tmp/decoy")
    for keys in (["src/a", "src/b"], ["src/c"]):
        _land(df, f"{bucket}/src", keys)
        refresh.refresh_on_arrival(spark, bucket, profiles, counts, f"{scratch}/final",
                                   f"{scratch}/ckpt").awaitTermination()
    final = {r["username"]: r["total"] for r in current_table(spark, f"{scratch}/final").collect()}
    # every row counts, the replay of txn 1 included: 10.50 + 10.50
    assert final == {"ann": 21, "bob": 10, "zed": None}
    assert PURCHASE_SCHEMA.fieldNames() == df.columns


def test_hourly_windows(spark, scratch):
    df = _purchases(spark)
    land, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for keys in (["src/a"], ["src/b"], ["src/c"]):
        _land(df, land, keys)
        windows.hourly_spend_stream(spark, land, out, ckpt).awaitTermination()
    got = {str(r["window_start"]): (r["on_time_rows"], r["total"], r["late_rows"])
           for r in windows.hourly_spend_result(spark, out).collect()}
    assert got == {
        "2026-01-01 10:00:00": (3, Decimal("20.50"), 1),
        "2026-01-01 11:00:00": (1, None, 0),
        "2026-01-01 08:00:00": (0, None, 1),
        "2026-01-02 09:00:00": (0, None, 1),
    }
    closed = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/closed")
    emitted = [str(r["window_start"]) for r in closed.collect()]
    assert emitted and len(emitted) == len(set(emitted))
    # a window emitted as closed already had its final on-time figures
    for r in closed.collect():
        assert (r["on_time_rows"], r["total"]) == got[str(r["window_start"])][:2]
    late = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/late")
    assert late.count() == 3


def test_profile_tables_stream_equals_batch(spark, sf01, scratch):
    from enrichkit.plans.profile_store import stored_history, stored_profiles
    from enrichkit.plans.profiles import profile_history, profile_upsert
    from enrichkit.sources.tables import API_RESPONSES, read_table
    from enrichkit.streaming import profiles as sp
    responses = read_table(spark, sf01, API_RESPONSES)
    cut = responses.select(F.percentile_approx(F.unix_micros("fetched_at"), [0.3, 0.7])).first()[0]
    t = F.unix_micros("fetched_at")
    slices = [t <= cut[0], (t > cut[0]) & (t <= cut[1]), t > cut[1]]
    for i, cond in enumerate(slices):
        responses.where(cond).write.parquet(f"{scratch}/land/s{i}")
        sp.profile_tables_stream(spark, f"{scratch}/land", f"{scratch}/tables",
                                 f"{scratch}/ckpt").awaitTermination()
    assert rows(stored_profiles(spark, f"{scratch}/tables")) == rows(profile_upsert(responses))
    assert rows(stored_history(spark, f"{scratch}/tables")) == rows(profile_history(responses))


def test_one_file_per_batch_gives_the_same_results(spark, scratch):
    df = _purchases(spark)
    land = f"{scratch}/src"
    for key in ("src/c", "src/a", "src/b"):
        _land(df, land, [key])
    counters.transactions_dedup_stream(spark, land, f"{scratch}/log", f"{scratch}/ck1",
                                       max_files_per_trigger=1).awaitTermination()
    assert rows(counters.dedup_totals(spark, f"{scratch}/log")) == rows(amount_totals_dedup(df))
    windows.hourly_spend_stream(spark, land, f"{scratch}/w", f"{scratch}/ck2",
                                max_files_per_trigger=1).awaitTermination()
    batches = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/w/partials")
    assert batches.select("batch_id").distinct().count() == 3
    got = {str(r["window_start"]): (r["on_time_rows"], r["late_rows"])
           for r in windows.hourly_spend_result(spark, f"{scratch}/w").collect()}
    assert got == {"2026-01-01 10:00:00": (3, 1), "2026-01-01 11:00:00": (1, 0),
                   "2026-01-01 08:00:00": (0, 1), "2026-01-02 09:00:00": (0, 1)}
    # The first file closed the window of 10 o'clock before the others brought its on-time rows.
    closed = {str(r["window_start"]): (r["on_time_rows"], r["total"])
              for r in windows.closed_windows(spark, f"{scratch}/w").collect()}
    assert closed["2026-01-01 10:00:00"] == (3, Decimal("20.50"))
    assert all(got[start][0] == rows for start, (rows, _) in closed.items())
