"""Raw CSV and JSON-lines transaction files, one row per landed line.

Lines are read with a fixed layout -- never an inferred one -- and split
into good rows (typed transactions) and quarantined lines with the first
reason that applies.  Classification is a short chain of projections per
line (regular expressions and strict ``from_json`` on the JVM), so the work
spreads over however many partitions the line table has, with no shuffle.

Format follows the file key: ``.csv`` (line 1 is a header, never data;
fields ``txn_id,username,amount,txn_time`` with double-quote quoting, a
doubled quote standing for one) or ``.json`` (one object per line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.config import materialize, new_work_dir
from enrichkit.functions.json_text import CORRUPT, exact_numbers, object_shaped, parse_strict
from enrichkit.functions.numeric import exact_sum, truncate_to_int
from enrichkit.functions.timeparse import ISO_Z, SPACED, parse_utc_seconds
from enrichkit.operators.aggregates import sum_by_key
from enrichkit.sources.tables import RETRIED_FILES, TRANSACTION_FILES, read_table

FIELDS = ["txn_id", "username", "amount", "txn_time"]

# One CSV field: a quoted run (doubled quotes inside) or a run without
# commas and quotes.  A good line is exactly four of them.
# Possessive, so that a long field takes no more of the stack than a short one.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
CSV_LINE = "^" + ",".join([_FIELD] * len(FIELDS)) + "$"
# The same for engines without possessive repetition.
CSV_LINE_SQL = CSV_LINE.replace("*+", "*")

WHOLE = r"^[+-]?[0-9]+$"
MONEY = r"^[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})$"

LINE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])
GOOD_COLUMNS = ["file_key", "line_no", "txn_id", "username", "amount", "txn_time"]


def _unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner ones; an empty field is NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its typed fields and ``reason`` (NULL when good).

    Reasons, first that applies: ``empty`` (only white space), ``malformed``
    (CSV not exactly four fields or an unclosed quote; JSON not one object),
    ``bad_txn_id``, ``bad_amount``, ``bad_time``.

    The work is split into successive projections so that each expensive
    expression (the line regex, the field split, the JSON parse) is
    evaluated once per line and its result reused.
    """
    is_csv = F.lower(F.col("file_key")).endswith(".csv")
    body = lines.where(~(is_csv & (F.col("line_no") == 1)))
    blank = ~F.col("line").rlike(r"\S")
    split = body.select(
        "file_key", "line_no", "line", is_csv.alias("_csv"), blank.alias("_blank"),
        F.when(is_csv & ~blank & F.col("line").rlike(CSV_LINE),
               F.array(*[F.regexp_extract("line", CSV_LINE, i + 1) for i in range(len(FIELDS))])).alias("_f"),
        F.when(~is_csv & ~blank, parse_strict(exact_numbers("line"), LINE_SCHEMA)).alias("_j"))
    json_ok = (F.col("_j").isNotNull() & F.col(f"_j.{CORRUPT}").isNull() & object_shaped("line"))
    shaped = split.select(
        "file_key", "line_no", "line", "_blank",
        F.when(F.col("_csv"), F.col("_f").isNotNull()).otherwise(json_ok).alias("_shape"),
        # An empty JSON string is a user name like any other, but no amount or time.
        *[F.when(F.col("_csv"), _unquote(F.col("_f")[i]))
          .otherwise(F.col("_j.username") if name == "username" else F.nullif(F.col(f"_j.{name}"), F.lit(""))).alias(f"_{name}")
          for i, name in enumerate(FIELDS)])
    typed = shaped.select(
        "file_key", "line_no", "line", "_blank", "_shape", "_username", "_amount", "_txn_time",
        F.when(F.col("_txn_id").rlike(WHOLE), F.col("_txn_id").try_cast("bigint")).alias("txn_id"),
        F.when(F.col("_amount").rlike(MONEY),
               F.col("_amount").try_cast(T.DecimalType(18, 2))).alias("amount"),
        parse_utc_seconds(F.col("_txn_time")).alias("txn_time"))
    reason = (F.when(F.col("_blank"), "empty")
              .when(~F.col("_shape"), "malformed")
              .when(F.col("txn_id").isNull(), "bad_txn_id")
              .when(F.col("_amount").isNotNull() & F.col("amount").isNull(), "bad_amount")
              .when(F.col("_txn_time").isNotNull() & F.col("txn_time").isNull(), "bad_time"))
    out = F.struct(F.col("file_key"), F.col("line_no"), F.col("line"), reason.alias("reason"),
                   F.col("txn_id"), F.col("_username").alias("username"), F.col("amount"),
                   F.col("txn_time"))
    # A one-row generator keeps filters on ``reason`` above the classification:
    # pushed below it, they would inline every parsing step into the filter.
    return typed.select(F.inline(F.array(out)))


def _good(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def _bad(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_key", "line_no", "reason", "line")


def _totals(good: DataFrame) -> DataFrame:
    sums = sum_by_key(good, ["username"], "amount", "_sum")
    return sums.select("username", truncate_to_int("_sum", "wrap").alias("total"))


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The bad lines of :func:`classify_lines` output, as written to the quarantine."""
    return _bad(classified)


def totals_of_good(classified: DataFrame) -> DataFrame:
    """Per-user 32-bit totals from the good lines of :func:`classify_lines` output."""
    return _totals(_good(classified))


def ingest_transaction_files(lines: DataFrame) -> DataFrame:
    """Typed rows for every good line, copies under another key included."""
    return _good(classify_lines(lines))


def validate_transaction_files(lines: DataFrame) -> DataFrame:
    """Quarantine: every non-header line that is not good, with its reason."""
    return _bad(classify_lines(lines))


def amount_totals_from_files(lines: DataFrame) -> DataFrame:
    """Whole-number spend per username from the good file lines, wrapped to 32 bits."""
    return _totals(ingest_transaction_files(lines))


RETRY = "-retry"


def without_superseded(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Leave out every file that landed again under its own key with ``-retry`` before the extension.

    A first landing may have broken off, so the later one replaces it whole.
    ``keys`` has the ``file_key`` of everything that landed.
    """
    replaced = (keys.where(F.col("file_key").rlike(f"{RETRY}\\.(csv|json)$"))
                .select(F.regexp_replace("file_key", f"{RETRY}(\\.(?:csv|json))$", "$1").alias("file_key")).distinct())
    return rows.join(replaced, "file_key", "left_anti")


def amount_totals_without_retries(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Whole-number spend per username from the raw files, each file counted once through its last landing.

    Spend is summed per file and user before superseded files are left out, so
    lines themselves aren't shuffled.  With ``quarantine_path``, bad lines are
    written there with their reason.
    """
    classified = classify_lines(lines)
    if quarantine_path:
        classified = materialize(classified, "classified-lines")
        _bad(classified).write.mode("overwrite").parquet(quarantine_path)
    per_file = _good(classified).groupBy("file_key", "username").agg(exact_sum("amount").alias("spend"))
    sums = (without_superseded(per_file, lines.select("file_key").distinct())
            .groupBy("username").agg(F.sum("spend").cast("decimal(38,2)").alias("spend")))
    return sums.select("username", truncate_to_int("spend", "wrap").alias("total"))


def split_and_write(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good rows as a typed Parquet table and bad lines to a quarantine.

    The line table is classified once and written, so both outputs come from
    one pass over the input.
    """
    classified = materialize(classify_lines(lines), "classified-lines")
    _good(classified).write.mode("overwrite").parquet(good_path)
    _bad(classified).write.mode("overwrite").parquet(quarantine_path)


def amount_totals_from_files_snapshot(lines: DataFrame, totals_path: str, quarantine_path: str) -> None:
    """Write the totals snapshot from the good lines and quarantine the bad
    ones, classifying every line once for both outputs; bad lines never fail
    the job."""
    from enrichkit.sources.snapshot import write_snapshot
    classified = materialize(classify_lines(lines), "classified-lines")
    _bad(classified).write.mode("overwrite").parquet(quarantine_path)
    write_snapshot(_totals(_good(classified)), totals_path)


def transaction_files_retry_dedup_job(spark, folder):
    """Totals from both tables of landed files, through a written snapshot; bad lines go to a quarantine beside it."""
    from enrichkit.sources.snapshot import write_snapshot
    out = new_work_dir(spark, "totals-without-retries")
    lines = _lines(spark, folder).unionByName(read_table(spark, folder, RETRIED_FILES))
    write_snapshot(amount_totals_without_retries(lines, f"{out}/quarantine"), f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def _lines(spark, folder):
    return read_table(spark, folder, TRANSACTION_FILES)


def ingest_transaction_files_job(spark, folder):
    return ingest_transaction_files(_lines(spark, folder))


def validate_transaction_files_job(spark, folder):
    return validate_transaction_files(_lines(spark, folder))


def amount_totals_from_files_job(spark, folder):
    return amount_totals_from_files(_lines(spark, folder))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

def _field_sql(i: int) -> str:
    raw = f"regexp_extract(line, '{CSV_LINE_SQL}', {i})"
    unq = (f"CASE WHEN starts_with({raw}, '\"') "
           f"THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END")
    return f"nullif({unq}, '')"


def _classified_cte() -> str:
    csv_vals = ", ".join(f"{_field_sql(i + 1)} AS c_{f}" for i, f in enumerate(FIELDS))
    json_vals = ", ".join(f"CASE WHEN j_ok THEN {value} END AS j_{f}" for f, value in (
        (f, f"CAST(line AS JSON)->>'$.{f}'" if f == "username" else f"nullif(CAST(line AS JSON)->>'$.{f}', '')")
        for f in FIELDS))
    pick = ", ".join(f"CASE WHEN is_csv THEN c_{f} ELSE j_{f} END AS v_{f}" for f in FIELDS)
    return f"""
base AS (
  SELECT file_key, line_no, line, lower(file_key) LIKE '%.csv' AS is_csv FROM transaction_files
  WHERE NOT (lower(file_key) LIKE '%.csv' AND line_no = 1)),
shaped AS (
  SELECT *, coalesce(NOT is_csv AND json_valid(line)
                     AND regexp_full_match(line, '\\s*\\{{[\\s\\S]*\\}}\\s*'), false) AS j_ok
  FROM base),
vals AS (
  SELECT *, CASE WHEN is_csv THEN regexp_full_match(line, '{CSV_LINE_SQL}') ELSE j_ok END AS shape_ok,
         {csv_vals}, {json_vals}
  FROM shaped),
typed AS (
  SELECT *, {pick} FROM vals),
conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_txn_id, '{WHOLE[1:-1]}') THEN TRY_CAST(v_txn_id AS BIGINT) END AS txn_id,
    CASE WHEN regexp_full_match(v_amount, '{MONEY[1:-1]}') THEN TRY_CAST(v_amount AS DECIMAL(18,2)) END AS amount,
    coalesce(try_strptime(v_txn_time, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(v_txn_time, '%Y-%m-%d %H:%M:%S'))
      AS ts
  FROM typed),
classified AS (
  SELECT file_key, line_no, line, txn_id, v_username AS username, amount, ts AS txn_time,
    CASE WHEN NOT regexp_matches(line, '\\S') THEN 'empty'
         WHEN NOT shape_ok THEN 'malformed'
         WHEN txn_id IS NULL THEN 'bad_txn_id'
         WHEN v_amount IS NOT NULL AND amount IS NULL THEN 'bad_amount'
         WHEN v_txn_time IS NOT NULL AND (ts IS NULL OR NOT (regexp_full_match(v_txn_time, '{ISO_Z[1:-1]}')
              OR regexp_full_match(v_txn_time, '{SPACED[1:-1]}'))) THEN 'bad_time'
    END AS reason
  FROM conv)
"""


CLASSIFIED_LINES_CTE = _classified_cte()

INGEST_TRANSACTION_FILES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_key, line_no, txn_id, username, amount, txn_time FROM classified WHERE reason IS NULL
"""

VALIDATE_TRANSACTION_FILES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_key, line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""

_WRAP = ("CAST(CASE WHEN (((w % 4294967296) + 4294967296) % 4294967296) >= 2147483648 "
         "THEN (((w % 4294967296) + 4294967296) % 4294967296) - 4294967296 "
         "ELSE (((w % 4294967296) + 4294967296) % 4294967296) END AS INTEGER)")

AMOUNT_TOTALS_FROM_FILES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT username, {_WRAP} AS total
FROM (SELECT username, CAST(trunc(sum(amount)) AS HUGEINT) AS w FROM classified
      WHERE reason IS NULL GROUP BY username)
"""

TRANSACTION_FILES_RETRY_DEDUP_SQL = f"""
WITH landed AS (SELECT * FROM transaction_files UNION ALL SELECT * FROM retried_files),
{CLASSIFIED_LINES_CTE.replace("FROM transaction_files", "FROM landed")}
SELECT username, {_WRAP} AS total
FROM (SELECT username, CAST(trunc(sum(amount)) AS HUGEINT) AS w FROM classified
      WHERE reason IS NULL AND regexp_replace(file_key, '\\.(csv|json)$', '-retry.\\1') NOT IN (SELECT file_key FROM landed)
      GROUP BY username)
"""
