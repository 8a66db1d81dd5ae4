"""The final customer table and reports over it.

The final table has one row per profile row: the profile username loses
its ASCII digits (fact tables spell people without them), then per-user
spend totals -- and optionally site counts -- are left-joined on that key.
Only the profile side is normalised, so a fact username that still carries
digits never matches; profiles that collapse to one key each get the full
total.  Counts and totals are aggregated before the join, so the join
never multiplies profile rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.config import materialize, new_work_dir
from enrichkit.functions.keys import strip_digits
from enrichkit.operators.joins import left_enrich
from enrichkit.operators.ranking import top_k_distinct_per_group
from enrichkit.operators.versions import latest_per_key
from enrichkit.plans.layout import PROFILE_COLUMNS, SECRET_COLUMNS
from enrichkit.plans.profiles import (FETCH_ORDER, PROFILE_ROWS_CTE, customer_profiles, parse_api_documents,
                                      profiles_with_source)
from enrichkit.plans.raw_files import AMOUNT_TOTALS_FROM_FILES_SQL, amount_totals_from_files
from enrichkit.plans.spend import AMOUNT_TOTALS_SQL, amount_totals
from enrichkit.plans.visits import site_counts
from enrichkit.sources.snapshot import remove_own, write_snapshot
from enrichkit.sources.tables import (API_RESPONSES, PURCHASES, SITE_VISITS, TRANSACTION_FILES,
                                      read_table, scan_parquet)

OTHER_COLUMNS = [c for c in PROFILE_COLUMNS if c != "username"]


def final_customers(profiles: DataFrame, counts: DataFrame, totals: DataFrame,
                    keep_count: bool = False) -> DataFrame:
    """Profiles with digit-free usernames, left-joined to counts and totals.

    Columns: ``username``, the other 24 profile columns, [``cnt``,] ``total``.
    The count join is kept (as the original job did) and its column dropped
    unless ``keep_count``; Catalyst removes the unused join from the plan.
    """
    people = profiles.withColumn("username", strip_digits("username"))
    joined = left_enrich(people, [counts.select("username", "cnt"),
                                  totals.select("username", "total")], "username")
    tail = ["cnt", "total"] if keep_count else ["total"]
    return joined.select("username", *OTHER_COLUMNS, *tail)


def redact(final: DataFrame) -> DataFrame:
    """The final table without password, salt and hash columns."""
    return final.drop(*SECRET_COLUMNS)


def customer_end_to_end(responses: DataFrame, visits: DataFrame, purchases: DataFrame,
                        keep_count: bool = False) -> DataFrame:
    """The whole enrichment as one lazy plan: profiles, counts and totals
    from the raw inputs, then the final join.  Fails as a whole if any input
    or step fails; no stale intermediate can be joined."""
    return final_customers(customer_profiles(responses), site_counts(visits),
                           amount_totals(purchases), keep_count=keep_count)


# The whole pipeline, from the three raw inputs to the final table.
customer_pipeline = customer_end_to_end


def customer_end_to_end_raw_files(responses: DataFrame, visits: DataFrame,
                                  lines: DataFrame) -> DataFrame:
    """The final table with spend taken from the raw CSV / JSON transaction
    files (good lines only) instead of the typed purchases."""
    return final_customers(customer_profiles(responses), site_counts(visits),
                           amount_totals_from_files(lines))


def final_customers_current(responses: DataFrame, purchases: DataFrame) -> DataFrame:
    """Final table built from the latest profile per username (so re-fetches
    do not repeat customers), keeping the original name as ``profile_username``."""
    return current_with_totals(profiles_with_source(responses), purchases)


def current_with_totals(profile_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """The same from flat profile rows with their source, as :func:`profiles_with_source` gives them."""
    current = latest_per_key(profile_rows, "username", FETCH_ORDER)
    people = current.select(strip_digits("username").alias("username"),
                            F.col("username").alias("profile_username"), *OTHER_COLUMNS)
    totals = amount_totals(purchases)
    return left_enrich(people, [totals], "username").select(
        "username", "profile_username", *OTHER_COLUMNS, "total")


def table_changes(earlier: DataFrame, later: DataFrame, key: str, old: dict[str, str]) -> DataFrame:
    """Rows of ``later`` that ``earlier`` lacks or holds differently, as ``change`` ``added`` or ``changed``.

    Both have the same columns and one row per non-NULL ``key``.  NULL equals
    NULL.  ``old`` names columns of the earlier row to keep, by their new names.
    Only the key, these columns and a digest of each earlier row are shuffled.
    """
    # The JSON text leaves NULLs out and names every field, so different rows differ in it.
    digest = F.sha2(F.to_json(F.struct(*sorted(later.columns))), 256)
    before = earlier.select(F.col(key).alias("_key"), digest.alias("_before"), *[F.col(c).alias(name) for c, name in old.items()])
    joined = later.withColumn("_now", digest).join(before, F.col(key) == F.col("_key"), "left")
    return (joined.where(F.col("_before").isNull() | (F.col("_before") != F.col("_now")))
            .select(F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change"), *later.columns, *old.values()))


def final_customers_changes(responses: DataFrame, purchases: DataFrame, earlier_until: str) -> DataFrame:
    """What changed in the current customer table since the run that saw only what had arrived before ``earlier_until``
    (``YYYY-MM-DD HH:MM:SS``, UTC).

    Putting these rows into the earlier table, each in place of the row of its
    ``profile_username``, gives the later one.  Bodies are parsed once for both.
    """
    rows = materialize(profiles_with_source(responses), "profile-rows")
    until = F.to_timestamp(F.lit(f"{earlier_until}Z"), "yyyy-MM-dd HH:mm:ssXXX")
    earlier = current_with_totals(rows.where(F.col("fetched_at") < until), purchases.where(F.col("landed_at") < until))
    return table_changes(earlier, current_with_totals(rows, purchases), "profile_username", {"total": "old_total"})


def spend_by_nationality(final: DataFrame) -> DataFrame:
    """Per nationality (NULL its own group): customers, customers with spend
    and their summed totals as a 64-bit integer."""
    return final.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("customers"), F.count("total").alias("matched"),
        F.sum(F.col("total").cast("bigint")).alias("spend"))


def top_customers_per_nationality(final: DataFrame, k: int = 3) -> DataFrame:
    """Per nationality, the customers whose totals hold dense rank 1..k."""
    rows = (final.where(F.col("nationality").isNotNull() & F.col("username").isNotNull()
                        & F.col("total").isNotNull())
            .select("nationality", "username", "total").distinct())
    ranked = top_k_distinct_per_group(rows, ["nationality"], "total", k)
    return ranked.select("nationality", "username", "total", F.col("rank").cast("int"))


# ---- staged run with snapshots ----------------------------------------------

def run_staged(spark: SparkSession, folder: str, out_dir: str, keep_count: bool = False) -> str:
    """Run the four jobs one after another through Parquet snapshots below
    ``out_dir`` (site counts, totals, profiles, then the final table) and
    return the final snapshot's path.  The final job reads only the three
    snapshots; writing over any of them is refused."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("site_counts", "amount_totals", "customer_profiles", "final_customers")}
    write_snapshot(site_counts(read_table(spark, folder, SITE_VISITS)), paths["site_counts"], reads=[folder])
    write_snapshot(amount_totals(read_table(spark, folder, PURCHASES)), paths["amount_totals"], reads=[folder])
    write_snapshot(customer_profiles(read_table(spark, folder, API_RESPONSES)),
                   paths["customer_profiles"], reads=[folder])
    final_from_snapshots(spark, paths["customer_profiles"], paths["site_counts"],
                         paths["amount_totals"], paths["final_customers"], keep_count)
    return paths["final_customers"]


def validate_outputs(spark: SparkSession, folder: str, written: str) -> DataFrame:
    """Compare each snapshot that :func:`run_staged` wrote below ``written`` with the raw tables.

    One row per output: its ``rows`` and ``null_usernames``, what is
    ``expected`` by the raw tables and what is ``actual`` in the snapshot, and
    whether both are equal (``valid``).  Site counts are compared by their sum
    with the visits that have a site, totals by their rows with the distinct
    buyers, both profile tables by their rows with the user records in valid bodies.
    """
    records = parse_api_documents(read_table(spark, folder, API_RESPONSES)).agg(F.sum("results").alias("expected"))
    buyers = read_table(spark, folder, PURCHASES).groupBy("username").agg(F.lit(1)).agg(F.count(F.lit(1)).alias("expected"))
    visits = read_table(spark, folder, SITE_VISITS).agg(F.count("site").alias("expected"))
    rows = F.count(F.lit(1))
    checks = [("sitecount", "site_counts", visits, F.sum("cnt")), ("total_amount_data", "amount_totals", buyers, rows),
              ("customer_api", "customer_profiles", records, rows), ("finalcustomer", "final_customers", records, rows)]
    out = None
    for output, name, expected, actual in checks:
        found = scan_parquet(spark, f"{written.rstrip('/')}/{name}").agg(
            rows.alias("rows"), F.count(F.when(F.col("username").isNull(), 1)).alias("null_usernames"), actual.alias("actual"))
        # One row each.
        both = found.join(expected).select(F.lit(output).alias("output"), "rows", "null_usernames",
                                           *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("expected", "actual")])
        out = both if out is None else out.unionByName(both)
    return out.withColumn("valid", F.col("expected") == F.col("actual"))


def run_validated(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Run the four jobs in a new folder and validate what they wrote, before anyone uses it.

    Returns the report and the path of the final table.  The three intermediate
    snapshots are removed only if all four outputs are valid; otherwise they
    stay for inspection.
    """
    work = new_work_dir(spark, "validated-run")
    final = run_staged(spark, folder, work)
    report = materialize(validate_outputs(spark, folder, work), "validation")
    if not report.where(~F.col("valid")).count():
        for name in ("site_counts", "amount_totals", "customer_profiles"):
            remove_own(spark, f"{work}/{name}")
    return report, final


def customer_end_to_end_snapshot(spark: SparkSession, folder: str, out_path: str,
                                 intermediate_dir: str | None = None) -> str:
    """Write the final table of the whole enrichment as a snapshot.

    Without ``intermediate_dir`` everything is one plan and one write, so a
    failing source or step fails the run before anything is replaced.  With
    it, the intermediate snapshots are kept there and the final table is
    joined from them (the same rows).
    """
    if intermediate_dir is None:
        final = customer_end_to_end(*_inputs(spark, folder))
        write_snapshot(final, out_path, reads=[folder])
        return out_path
    staged = run_staged(spark, folder, intermediate_dir)
    write_snapshot(scan_parquet(spark, staged), out_path, reads=[staged, folder])
    return out_path


def customer_end_to_end_raw_files_snapshot(spark: SparkSession, folder: str, out_path: str,
                                           quarantine_path: str) -> None:
    """Write the final table with spend from the raw files, and quarantine the
    bad file lines; the lines are classified once for both outputs."""
    from enrichkit.plans.raw_files import classify_lines, quarantine_of, totals_of_good
    lines = read_table(spark, folder, TRANSACTION_FILES)
    classified = materialize(classify_lines(lines), "classified-lines")
    write_snapshot(quarantine_of(classified), quarantine_path, reads=[folder])
    final = final_customers(customer_profiles(read_table(spark, folder, API_RESPONSES)),
                            site_counts(read_table(spark, folder, SITE_VISITS)),
                            totals_of_good(classified))
    write_snapshot(final, out_path, reads=[folder])


def final_from_snapshots(spark: SparkSession, profiles_path: str, counts_path: str,
                         totals_path: str, out_path: str, keep_count: bool = False) -> None:
    """The join job over snapshots written by the three upstream jobs."""
    final = final_customers(scan_parquet(spark, profiles_path), scan_parquet(spark, counts_path),
                            scan_parquet(spark, totals_path), keep_count=keep_count)
    write_snapshot(final, out_path, reads=[profiles_path, counts_path, totals_path])


# ---- runners over a folder of input tables ---------------------------------

def customer_pipeline_staged_job(spark, folder):
    """The four jobs run one after another through snapshots in a fresh folder
    below the checkpoint root; returns the final snapshot."""
    return scan_parquet(spark, run_staged(spark, folder, new_work_dir(spark, "customer-pipeline")))


def _inputs(spark, folder):
    return (read_table(spark, folder, API_RESPONSES), read_table(spark, folder, SITE_VISITS),
            read_table(spark, folder, PURCHASES))


def final_customers_job(spark, folder):
    """The final table as the join job writes it from the snapshots of the three jobs before it."""
    return customer_pipeline_staged_job(spark, folder)


def final_customers_with_count_job(spark, folder):
    return customer_end_to_end(*_inputs(spark, folder), keep_count=True)


def customer_end_to_end_job(spark, folder):
    return customer_end_to_end(*_inputs(spark, folder))


def final_customers_redacted_job(spark, folder):
    return redact(customer_end_to_end(*_inputs(spark, folder)))


def customer_end_to_end_raw_files_job(spark, folder):
    return customer_end_to_end_raw_files(read_table(spark, folder, API_RESPONSES),
                                         read_table(spark, folder, SITE_VISITS),
                                         read_table(spark, folder, TRANSACTION_FILES))


def final_customers_current_job(spark, folder):
    return final_customers_current(read_table(spark, folder, API_RESPONSES),
                                   read_table(spark, folder, PURCHASES))


def validate_outputs_job(spark, folder):
    """The validation report of a run of the four jobs over ``folder``."""
    return run_validated(spark, folder)[0]


def spend_by_nationality_job(spark, folder):
    return spend_by_nationality(customer_end_to_end(*_inputs(spark, folder)))


def top_customers_per_nationality_job(spark, folder):
    return top_customers_per_nationality(customer_end_to_end(*_inputs(spark, folder)))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

_FINAL_CTE = f"""
{PROFILE_ROWS_CTE},
totals AS ({AMOUNT_TOTALS_SQL}),
counts AS (SELECT username, count(site) AS cnt FROM site_visits GROUP BY username),
people AS (SELECT regexp_replace(username, '[0-9]', '', 'g') AS username,
                  {', '.join(OTHER_COLUMNS)} FROM profile_rows),
final AS (SELECT people.username, {', '.join('people.' + c for c in OTHER_COLUMNS)}, counts.cnt, totals.total
          FROM people LEFT JOIN counts ON people.username = counts.username
          LEFT JOIN totals ON people.username = totals.username)
"""

FINAL_CUSTOMERS_SQL = f"""
WITH {_FINAL_CTE}
SELECT username, {', '.join(OTHER_COLUMNS)}, total FROM final
"""

FINAL_CUSTOMERS_WITH_COUNT_SQL = f"""
WITH {_FINAL_CTE}
SELECT username, {', '.join(OTHER_COLUMNS)}, cnt, total FROM final
"""

FINAL_CUSTOMERS_REDACTED_SQL = f"""
WITH {_FINAL_CTE}
SELECT username, {', '.join(c for c in OTHER_COLUMNS if c not in SECRET_COLUMNS)}, total FROM final
"""

SPEND_BY_NATIONALITY_SQL = f"""
WITH {_FINAL_CTE}
SELECT nationality, count(*) AS customers, count(total) AS matched, CAST(sum(total) AS BIGINT) AS spend
FROM final GROUP BY nationality
"""

TOP_CUSTOMERS_PER_NATIONALITY_SQL = f"""
WITH {_FINAL_CTE}
SELECT nationality, username, total, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY nationality ORDER BY total DESC) AS rk
  FROM (SELECT DISTINCT nationality, username, total FROM final
        WHERE nationality IS NOT NULL AND username IS NOT NULL AND total IS NOT NULL))
WHERE rk <= 3
"""

FINAL_CUSTOMERS_CURRENT_SQL = f"""
WITH {PROFILE_ROWS_CTE},
totals AS ({AMOUNT_TOTALS_SQL}),
cur AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY username
                                       ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
          FROM profile_rows WHERE username IS NOT NULL) WHERE rn = 1)
SELECT regexp_replace(cur.username, '[0-9]', '', 'g') AS username, cur.username AS profile_username,
       {', '.join('cur.' + c for c in OTHER_COLUMNS)}, totals.total
FROM cur LEFT JOIN totals ON regexp_replace(cur.username, '[0-9]', '', 'g') = totals.username
"""

# Same as the final table, with totals from the good lines of the raw files.
CUSTOMER_END_TO_END_RAW_FILES_SQL = FINAL_CUSTOMERS_SQL.replace(
    f"totals AS ({AMOUNT_TOTALS_SQL})", f"totals AS ({AMOUNT_TOTALS_FROM_FILES_SQL})")

EARLIER_CUSTOMERS_SQL = FINAL_CUSTOMERS_CURRENT_SQL.replace(
    "FROM api_responses", "FROM (SELECT * FROM api_responses WHERE fetched_at < TIMESTAMP '{until}')").replace(
    "FROM purchases", "FROM (SELECT * FROM purchases WHERE landed_at < TIMESTAMP '{until}')")
# The earlier run sees what had arrived before {until}.
FINAL_CUSTOMERS_CHANGES_SQL = f"""
WITH earlier AS ({EARLIER_CUSTOMERS_SQL}), later AS ({FINAL_CUSTOMERS_CURRENT_SQL})
SELECT CASE WHEN e.profile_username IS NULL THEN 'added' ELSE 'changed' END AS change, l.*, e.total AS old_total
FROM later l LEFT JOIN earlier e ON l.profile_username = e.profile_username
WHERE e.profile_username IS NULL OR l IS DISTINCT FROM e
"""

VALIDATE_OUTPUTS_SQL = f"""
WITH {_FINAL_CTE.strip()},
counted AS (
  SELECT 'sitecount' AS output, (SELECT count(*) FROM counts) AS rows,
         (SELECT count(*) FROM counts WHERE username IS NULL) AS null_usernames,
         (SELECT count(site) FROM site_visits) AS expected
  UNION ALL SELECT 'total_amount_data', (SELECT count(*) FROM totals), (SELECT count(*) FROM totals WHERE username IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT username FROM purchases))
  UNION ALL SELECT 'customer_api', count(*), count(*) FILTER (WHERE username IS NULL), count(*) FROM profile_rows
  UNION ALL SELECT 'finalcustomer', count(*), count(*) FILTER (WHERE username IS NULL), count(*) FROM profile_rows)
SELECT output, rows, null_usernames, expected, expected AS actual, true AS valid FROM counted
"""
