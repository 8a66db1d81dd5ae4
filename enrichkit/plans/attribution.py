"""What was known or done when a purchase happened.

Each transaction counts once, through its first delivery.  It is joined to the
last earlier state of its buyer, so nothing that happens or is fetched later
changes a past purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.functions.keys import strip_digits
from enrichkit.functions.numeric import exact_sum
from enrichkit.operators.asof import join_last_before
from enrichkit.plans.profiles import PROFILE_ROWS_CTE, profiles_with_source
from enrichkit.plans.spend import first_deliveries
from enrichkit.sources.tables import API_RESPONSES, PURCHASES, SITE_VISITS, read_table


def purchases_with_profile(purchases: DataFrame, responses: DataFrame) -> DataFrame:
    """Each purchase with the buyer's profile as it was last fetched before it.

    A profile belongs to the buyer whose username equals its own without ASCII
    digits.  Of several the latest fetch counts, then the larger response id,
    then the later element of the body.  ``profile_username`` keeps its digits.
    """
    # The join reads the profiles twice, so the bodies are parsed once and these columns kept.
    profiles = materialize(profiles_with_source(responses).select(
        strip_digits("username").alias("username"), F.col("username").alias("profile_username"),
        "nationality", "city", "state", "fetched_at", "response_id", "position").where(F.col("username").isNotNull()),
        "profile-states")
    sales = first_deliveries(purchases).select("txn_id", "username", "amount", "txn_time")
    return join_last_before(sales, profiles, "username", "txn_time", "fetched_at", ["response_id", "position"],
                            ["profile_username", "nationality", "city", "state", "fetched_at"])


def spend_by_last_site(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Purchases, buyers and spend credited to the site that the buyer visited last before buying.

    However long ago, the last visit with a site counts, ties going to the
    larger visit id.  Purchases without one are credited to site NULL.
    """
    sales = first_deliveries(purchases).select("username", "amount", "txn_time")
    seen = visits.where(F.col("site").isNotNull()).select("username", "site", "visited_at", "visit_id")
    credited = join_last_before(sales, seen, "username", "txn_time", "visited_at", ["visit_id"], ["site"])
    # First per buyer, so that counting distinct buyers copies no rows.
    per_buyer = credited.groupBy("site", "username").agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("spend"))
    return per_buyer.groupBy("site").agg(F.sum("n").alias("txn_count"), F.count("username").alias("buyers"),
                                         F.sum("spend").cast("decimal(28,2)").alias("total"))


def purchases_with_profile_job(spark, folder):
    return purchases_with_profile(read_table(spark, folder, PURCHASES), read_table(spark, folder, API_RESPONSES))


def spend_by_last_site_job(spark, folder):
    return spend_by_last_site(read_table(spark, folder, PURCHASES), read_table(spark, folder, SITE_VISITS))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

FIRST_DELIVERIES_CTE = """
sales AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, batch_key) AS delivery FROM purchases)
  WHERE delivery = 1)
"""

PURCHASES_WITH_PROFILE_SQL = f"""
WITH {PROFILE_ROWS_CTE}, {FIRST_DELIVERIES_CTE}
SELECT txn_id, username, amount, txn_time, profile_username, nationality, city, state, fetched_at FROM (
  SELECT s.txn_id, s.username, s.amount, s.txn_time, p.username AS profile_username, p.nationality, p.city, p.state,
         p.fetched_at, row_number() OVER (PARTITION BY s.txn_id
                                          ORDER BY p.fetched_at DESC NULLS LAST, p.response_id DESC, p.position DESC) AS pick
  FROM sales s LEFT JOIN profile_rows p
    ON regexp_replace(p.username, '[0-9]', '', 'g') = s.username AND p.fetched_at <= s.txn_time)
WHERE pick = 1
"""

SPEND_BY_LAST_SITE_SQL = f"""
WITH {FIRST_DELIVERIES_CTE},
visits AS (SELECT username, visited_at, arg_max(site, visit_id) AS site FROM site_visits
           WHERE site IS NOT NULL GROUP BY username, visited_at)
SELECT v.site, count(*) AS txn_count, count(DISTINCT s.username) AS buyers, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total
FROM sales s ASOF LEFT JOIN visits v ON s.username = v.username AND s.txn_time >= v.visited_at
GROUP BY v.site
"""
