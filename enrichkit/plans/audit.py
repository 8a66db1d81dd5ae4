"""Join audits: which fact rows reach the final table, and why not.

All of them first reduce each side to one row per distinct username (an
aggregate with a partial step), then compare keys with semi/anti joins, so
the big fact tables are never joined row by row against the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.functions.keys import has_ascii_digit, loose_key, strip_digits
from enrichkit.functions.numeric import exact_sum
from enrichkit.plans.profiles import PROFILE_ROWS_CTE, customer_profiles
from enrichkit.sources.tables import API_RESPONSES, PURCHASES, SITE_VISITS, read_table


def profile_keys(responses: DataFrame) -> DataFrame:
    """Distinct digit-free profile usernames (``key``), NULL left out."""
    return (customer_profiles(responses).select(strip_digits("username").alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def unmatched_transaction_users(purchases: DataFrame, responses: DataFrame) -> DataFrame:
    """Transaction usernames equal to no digit-free profile name, with rows and spend."""
    per_user = (purchases.where(F.col("username").isNotNull()).groupBy("username")
                .agg(F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("total")))
    keys = profile_keys(responses)
    return per_user.join(keys, per_user["username"] == keys["key"], "left_anti")


def unmatched_visit_users(visits: DataFrame, responses: DataFrame) -> DataFrame:
    """Visit usernames equal to no digit-free profile name, with visits and site counts."""
    per_user = (visits.where(F.col("username").isNotNull()).groupBy("username")
                .agg(F.count(F.lit(1)).alias("visits"), F.count("site").alias("cnt")))
    keys = profile_keys(responses)
    return per_user.join(keys, per_user["username"] == keys["key"], "left_anti")


def profiles_without_activity(responses: DataFrame, visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Profile usernames whose digit-free key matches no visit and no purchase username."""
    names = (customer_profiles(responses).select("username").where(F.col("username").isNotNull())
             .distinct().withColumn("key_name", strip_digits("username")))
    active = (visits.select("username").unionByName(purchases.select("username"))
              .where(F.col("username").isNotNull()).distinct())
    return names.join(active, names["key_name"] == active["username"], "left_anti").select(
        names["username"], "key_name")


def join_key_audit(visits: DataFrame, purchases: DataFrame, responses: DataFrame) -> DataFrame:
    """Fact rows per (source, status): null, matched, digits, case_or_space, unknown."""
    facts = (visits.select(F.lit("site_visits").alias("source"), "username")
             .unionByName(purchases.select(F.lit("purchases").alias("source"), "username"))
             .groupBy("source", "username").agg(F.count(F.lit(1)).alias("rows")))
    keys = materialize(profile_keys(responses), "profile-keys")  # read twice below
    exact = keys.select(F.col("key").alias("username"), F.lit(True).alias("_exact"))
    loose = keys.select(loose_key("key").alias("_lk")).distinct().withColumn("_loose", F.lit(True))
    tagged = (facts.join(exact, "username", "left")
              .withColumn("_lk", loose_key("username"))
              .join(loose, "_lk", "left"))
    status = (F.when(F.col("username").isNull(), "null")
              .when(F.col("_exact"), "matched")
              .when(has_ascii_digit("username"), "digits")
              .when(F.col("_loose"), "case_or_space")
              .otherwise("unknown"))
    return tagged.groupBy("source", status.alias("status")).agg(F.sum("rows").alias("rows"))


def user_activity_summary(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per fact-side username: visits, distinct sites, purchase rows, spend,
    first and last activity across both tables."""
    per_site = (visits.where(F.col("username").isNotNull()).groupBy("username", "site")
                .agg(F.count(F.lit(1)).alias("n"), F.min("visited_at").alias("lo"),
                     F.max("visited_at").alias("hi")))
    v = per_site.groupBy("username").agg(
        F.sum("n").alias("visits"), F.count("site").alias("sites"),
        F.min("lo").alias("v_first"), F.max("hi").alias("v_last"))
    p = (purchases.where(F.col("username").isNotNull()).groupBy("username")
         .agg(F.count(F.lit(1)).alias("purchase_rows"), exact_sum("amount").alias("spend"),
              F.min("txn_time").alias("p_first"), F.max("txn_time").alias("p_last")))
    j = v.join(p, "username", "full")
    return j.select(
        "username", F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("sites", F.lit(0)).alias("sites"),
        F.coalesce("purchase_rows", F.lit(0)).alias("purchase_rows"), "spend",
        F.least("v_first", "p_first").alias("first_seen"),
        F.greatest("v_last", "p_last").alias("last_seen"))


def approx_active_users(visits: DataFrame, purchases: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: HyperLogLog estimates of distinct visitors and buyers.

    Both tables feed one aggregate (tagged by source), so no join is needed.
    DataSketches HLL sketches (``hll_sketch_agg``) are built per partition
    and merged; ``lg_k=16`` gives a relative standard error near 0.4%, well
    inside a 2% error.  Sketches skip empty strings, so every name goes in with
    a letter before it.
    """
    both = (visits.select(F.lit(True).alias("v"), "username")
            .unionByName(purchases.select(F.lit(False).alias("v"), "username")))

    def estimate(which):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(which, F.concat(F.lit("u"), "username")), lg_k))

    return both.agg(estimate(F.col("v")).cast("double").alias("visitors"),
                    estimate(~F.col("v")).cast("double").alias("buyers"))


def unmatched_transaction_users_job(spark, folder):
    return unmatched_transaction_users(read_table(spark, folder, PURCHASES),
                                       read_table(spark, folder, API_RESPONSES))


def unmatched_visit_users_job(spark, folder):
    return unmatched_visit_users(read_table(spark, folder, SITE_VISITS),
                                 read_table(spark, folder, API_RESPONSES))


def profiles_without_activity_job(spark, folder):
    return profiles_without_activity(read_table(spark, folder, API_RESPONSES),
                                     read_table(spark, folder, SITE_VISITS),
                                     read_table(spark, folder, PURCHASES))


def join_key_audit_job(spark, folder):
    return join_key_audit(read_table(spark, folder, SITE_VISITS), read_table(spark, folder, PURCHASES),
                          read_table(spark, folder, API_RESPONSES))


def user_activity_summary_job(spark, folder):
    return user_activity_summary(read_table(spark, folder, SITE_VISITS),
                                 read_table(spark, folder, PURCHASES))


def approx_active_users_job(spark, folder):
    return approx_active_users(read_table(spark, folder, SITE_VISITS),
                               read_table(spark, folder, PURCHASES))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

_KEYS_CTE = f"""
{PROFILE_ROWS_CTE},
keys AS (SELECT DISTINCT regexp_replace(username, '[0-9]', '', 'g') AS k
         FROM profile_rows WHERE username IS NOT NULL)
"""

UNMATCHED_TRANSACTION_USERS_SQL = f"""
WITH {_KEYS_CTE}
SELECT username, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM purchases WHERE username IS NOT NULL AND username NOT IN (SELECT k FROM keys)
GROUP BY username
"""

UNMATCHED_VISIT_USERS_SQL = f"""
WITH {_KEYS_CTE}
SELECT username, count(*) AS visits, count(site) AS cnt
FROM site_visits WHERE username IS NOT NULL AND username NOT IN (SELECT k FROM keys)
GROUP BY username
"""

PROFILES_WITHOUT_ACTIVITY_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT DISTINCT username, regexp_replace(username, '[0-9]', '', 'g') AS key_name
FROM profile_rows WHERE username IS NOT NULL
  AND regexp_replace(username, '[0-9]', '', 'g') NOT IN
      (SELECT username FROM site_visits WHERE username IS NOT NULL
       UNION SELECT username FROM purchases WHERE username IS NOT NULL)
"""

JOIN_KEY_AUDIT_SQL = f"""
WITH {_KEYS_CTE},
facts AS (SELECT 'site_visits' AS source, username FROM site_visits
          UNION ALL SELECT 'purchases', username FROM purchases)
SELECT source,
       CASE WHEN username IS NULL THEN 'null'
            WHEN username IN (SELECT k FROM keys) THEN 'matched'
            WHEN regexp_matches(username, '[0-9]') THEN 'digits'
            WHEN lower(trim(username)) IN (SELECT lower(trim(k)) FROM keys) THEN 'case_or_space'
            ELSE 'unknown' END AS status,
       count(*) AS rows
FROM facts GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH v AS (SELECT username, count(*) AS visits, count(DISTINCT site) AS sites,
                  min(visited_at) AS f, max(visited_at) AS l
           FROM site_visits WHERE username IS NOT NULL GROUP BY username),
p AS (SELECT username, count(*) AS purchase_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
             min(txn_time) AS f, max(txn_time) AS l
      FROM purchases WHERE username IS NOT NULL GROUP BY username)
SELECT coalesce(v.username, p.username) AS username, coalesce(v.visits, 0) AS visits,
       coalesce(v.sites, 0) AS sites, coalesce(p.purchase_rows, 0) AS purchase_rows, p.spend,
       CASE WHEN v.f IS NULL THEN p.f WHEN p.f IS NULL THEN v.f ELSE least(v.f, p.f) END AS first_seen,
       CASE WHEN v.l IS NULL THEN p.l WHEN p.l IS NULL THEN v.l ELSE greatest(v.l, p.l) END AS last_seen
FROM v FULL OUTER JOIN p ON v.username = p.username
"""
