"""Transaction files as uploaders write them: own column orders, difficult names, second landings."""

import pytest
from pyspark.sql import functions as F

from enrichkit.plans.raw_files import amount_totals_without_retries
from enrichkit.plans.spend import amount_totals_from_folder
from enrichkit.sources.files import scan_csv

# Made-up names that are easily lost or altered on the way through a file.
NAMES = [None, "", "a,b", 'q"x"', '"', 'b\\"e', "l\nb", "c\rd", "e\r\nf", "  sp ", "ñ🙂", "\\N", "null", "txn_id", "#c", "\\"]


def _write(rows, columns, path):
    (rows.select(*columns).write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def test_totals_from_a_folder_keep_every_name(spark, scratch):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "txn_id long, username string").select(
        "txn_id", "username", (F.col("txn_id") + 0.75).cast("decimal(18,2)").alias("amount"),
        F.timestamp_seconds(F.lit(1_767_000_000)).alias("txn_time"), F.lit("web").alias("channel"))
    _write(rows, ["txn_id", "username", "amount", "txn_time"], f"{scratch}/in/a")
    _write(rows, ["channel", "amount", "username", "txn_time", "txn_id"], f"{scratch}/in/b")
    rows.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/in/c")
    got = {r.username: r.total for r in amount_totals_from_folder(spark, f"{scratch}/in").collect()}
    assert got == {n: int(3 * (i + 0.75)) for i, n in enumerate(NAMES)}


@pytest.mark.parametrize("text,wrong", [("txn_id,username,amount\n1,a,2.00\n", "txn_time"),
                                        ("txn_id,username,amount,txn_time\n1,a,much,2026-01-05T10:11:12Z\n", "much")])
def test_csv_that_does_not_fit_fails_the_read(spark, tmp_path, text, wrong):
    (tmp_path / "x.csv").write_text(text)
    with pytest.raises(Exception, match=wrong):
        scan_csv(spark, str(tmp_path / "x.csv")).collect()


def test_only_the_last_landing_of_a_file_counts(spark, scratch):
    line = lambda key, no, user, amount: (key, no, f'{{"txn_id": {no}, "username": "{user}", "amount": {amount}}}')
    lines = [line("a.json", 1, "ann", 1), line("a.json", 2, "bob", 1), line("a-retry.json", 1, "ann", 2),
             line("a-retry-retry.json", 1, "ann", 4), line("b-retry.json", 1, "ann", 8), line("c.json", 1, "cy", 16),
             line("c-retry.csv", 2, "cy", 32), ("c-retry.csv", 3, "7,cy,64,"), ("a-retry-retry.json", 2, "{")]
    table = spark.createDataFrame(lines, "file_key string, line_no int, line string")
    got = {r.username: r.total for r in amount_totals_without_retries(table, f"{scratch}/bad").collect()}
    assert got == {"ann": 12, "cy": 80}
    assert {(r.file_key, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {
        ("c-retry.csv", "malformed"), ("a-retry-retry.json", "malformed")}
