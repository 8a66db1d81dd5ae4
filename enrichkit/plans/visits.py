"""Jobs over the site-visit warehouse table (the largest input).

Every job here is an aggregate with a map-side partial step, so the shared
``guest`` account (a tenth of all visits) and other hot keys are reduced
inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.timeparse import utc_date
from enrichkit.operators.aggregates import count_by_key
from enrichkit.operators.ranking import top_n
from enrichkit.sources.tables import SITE_VISITS, read_table


def site_counts(visits: DataFrame) -> DataFrame:
    """Per username (NULL its own group), the number of rows with a non-NULL site."""
    return count_by_key(visits.select("username", "site"), ["username"], "site", "cnt")


def site_counts_dedup(visits: DataFrame) -> DataFrame:
    """Per username, distinct visit_ids among its rows with a site; copies
    left by warehouse reloads (same visit_id) count once."""
    return (visits.groupBy("username")
            .agg(F.countDistinct(F.when(F.col("site").isNotNull(), F.col("visit_id"))).alias("cnt")))


def visits_per_site(visits: DataFrame) -> DataFrame:
    """Per non-NULL site: visit rows and distinct non-NULL visitors.

    Two plain aggregates (per site and user, then per site) instead of a
    distinct count next to a plain one, which Spark would plan by copying
    every row once per aggregate before the shuffle.
    """
    per_user = (visits.where(F.col("site").isNotNull()).groupBy("site", "username")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("site").agg(F.sum("n").alias("visits"),
                                        F.count("username").alias("visitors"))


def approx_distinct_visitors_per_site(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per site: exact visit rows and a HyperLogLog estimate of distinct visitors.

    Each site keeps a DataSketches HLL sketch (``hll_sketch_agg``); sketches
    are built per input partition and merged after the shuffle, so no
    (site, user) pair is ever shuffled.  ``lg_k=14`` gives a relative
    standard error of about 0.8%, keeping every site well inside 5%; small
    sites stay in the sketch's exact list mode.  Sketches skip empty strings, so
    every name goes in with a letter before it.
    """
    return (visits.where(F.col("site").isNotNull()).groupBy("site")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "username"), lg_k))
                 .cast("double").alias("approx_visitors")))


def top_sites(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most visited sites (ties by site ascending) with rank 1..n."""
    per_site = (visits.where(F.col("site").isNotNull()).groupBy("site")
                .agg(F.count(F.lit(1)).alias("visits")))
    ranked = top_n(per_site, [F.col("visits").desc(), F.col("site").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "site", "visits")


def favorite_site_per_user(visits: DataFrame) -> DataFrame:
    """Per non-NULL username, its most visited site (ties to the smallest site)."""
    pairs = (visits.where(F.col("username").isNotNull() & F.col("site").isNotNull())
             .groupBy("username", "site").agg(F.count(F.lit(1)).alias("visits")))
    # Smallest (-visits, site) = most visits, then smallest site.
    best = pairs.groupBy("username").agg(
        F.min(F.struct((-F.col("visits")).alias("nv"), F.col("site"))).alias("b"))
    return best.select("username", F.col("b.site").alias("site"), (-F.col("b.nv")).alias("visits"))


def distinct_sites_per_user(visits: DataFrame) -> DataFrame:
    """Per username (NULL its own group), distinct non-NULL sites."""
    return visits.groupBy("username").agg(F.countDistinct("site").alias("sites"))


def daily_active_visitors(visits: DataFrame) -> DataFrame:
    """Per UTC day: distinct visits, those with a site, distinct visitors.

    Copies of a visit share its visit_id and are identical, so visits are
    first reduced to one row each, then counted per (day, user) and per day:
    three plain aggregates, each smaller than the last, instead of three
    distinct counts that would copy every row three times.
    """
    v = visits.select("visit_id", "username", "site", utc_date("visited_at").alias("day"))
    one = v.groupBy("day", "visit_id").agg(
        F.min("username").alias("username"),
        F.max(F.col("site").isNotNull().cast("int")).alias("has_site"))
    per_user = one.groupBy("day", "username").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("has_site").alias("s"))
    return per_user.groupBy("day").agg(F.sum("n").alias("visits"),
                                       F.sum("s").cast("long").alias("with_site"),
                                       F.count("username").alias("visitors"))


def site_counts_snapshot(spark, fmt: str, options: dict, env_mapping: dict, out_path: str) -> None:
    """Read the whole warehouse table (settings checked first, values never
    logged) and write the per-user site counts as the site-count snapshot."""
    from enrichkit.sources.snapshot import write_snapshot
    from enrichkit.sources.warehouse import scan_warehouse
    visits = scan_warehouse(spark, fmt, options, env_mapping)
    write_snapshot(site_counts(visits), out_path)


def _visits(spark, folder):
    return read_table(spark, folder, SITE_VISITS)


def site_counts_job(spark, folder):
    return site_counts(_visits(spark, folder))


def site_counts_dedup_job(spark, folder):
    return site_counts_dedup(_visits(spark, folder))


def visits_per_site_job(spark, folder):
    return visits_per_site(_visits(spark, folder))


def approx_distinct_visitors_per_site_job(spark, folder):
    return approx_distinct_visitors_per_site(_visits(spark, folder))


def top_sites_job(spark, folder):
    return top_sites(_visits(spark, folder))


def favorite_site_per_user_job(spark, folder):
    return favorite_site_per_user(_visits(spark, folder))


def distinct_sites_per_user_job(spark, folder):
    return distinct_sites_per_user(_visits(spark, folder))


def daily_active_visitors_job(spark, folder):
    return daily_active_visitors(_visits(spark, folder))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

SITE_COUNTS_SQL = """
SELECT username, count(site) AS cnt FROM site_visits GROUP BY username
"""

SITE_COUNTS_DEDUP_SQL = """
SELECT username, count(DISTINCT CASE WHEN site IS NOT NULL THEN visit_id END) AS cnt
FROM site_visits GROUP BY username
"""

VISITS_PER_SITE_SQL = """
SELECT site, count(*) AS visits, count(DISTINCT username) AS visitors
FROM site_visits WHERE site IS NOT NULL GROUP BY site
"""

TOP_SITES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, site) AS INTEGER) AS rank, site, visits
FROM (SELECT site, count(*) AS visits FROM site_visits WHERE site IS NOT NULL GROUP BY site)
ORDER BY visits DESC, site LIMIT 10
"""

FAVORITE_SITE_PER_USER_SQL = """
SELECT username, site, visits FROM (
  SELECT username, site, count(*) AS visits,
         row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, site) AS rn
  FROM site_visits WHERE username IS NOT NULL AND site IS NOT NULL
  GROUP BY username, site)
WHERE rn = 1
"""

DISTINCT_SITES_PER_USER_SQL = """
SELECT username, count(DISTINCT site) AS sites FROM site_visits GROUP BY username
"""

DAILY_ACTIVE_VISITORS_SQL = """
SELECT CAST(timezone('UTC', visited_at) AS DATE) AS day,
       count(DISTINCT visit_id) AS visits,
       count(DISTINCT CASE WHEN site IS NOT NULL THEN visit_id END) AS with_site,
       count(DISTINCT username) AS visitors
FROM site_visits GROUP BY 1
"""
