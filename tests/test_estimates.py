"""Approximate jobs stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from enrichkit.plans.audit import approx_active_users
from enrichkit.plans.spend import spend_quantiles, user_spend
from enrichkit.plans.visits import approx_distinct_visitors_per_site, visits_per_site
from enrichkit.sources.tables import PURCHASES, SITE_VISITS, read_table


def test_visitors_per_site_within_5_percent(spark, sf01):
    visits = read_table(spark, sf01, SITE_VISITS)
    exact = {r["site"]: (r["visits"], r["visitors"]) for r in visits_per_site(visits).collect()}
    approx = {r["site"]: (r["visits"], r["approx_visitors"])
              for r in approx_distinct_visitors_per_site(visits).collect()}
    assert exact.keys() == approx.keys()
    for site, (n, v) in exact.items():
        assert approx[site][0] == n
        assert abs(approx[site][1] - v) <= 0.05 * v


def test_active_users_within_2_percent(spark, sf01):
    visits = read_table(spark, sf01, SITE_VISITS)
    purchases = read_table(spark, sf01, PURCHASES)
    est = approx_active_users(visits, purchases).first()
    exact_v = visits.select(F.countDistinct("username")).first()[0]
    exact_b = purchases.select(F.countDistinct("username")).first()[0]
    assert abs(est["visitors"] - exact_v) <= 0.02 * exact_v
    assert abs(est["buyers"] - exact_b) <= 0.02 * exact_b


def test_quantiles_within_rank_error(spark, sf01):
    purchases = read_table(spark, sf01, PURCHASES)
    totals = sorted(float(r[0]) for r in user_spend(purchases).select("total").collect())
    n = len(totals)

    def lower(p):
        p = min(max(p, 0.0), 1.0)
        for t in totals:
            if sum(1 for x in totals if x <= t) >= p * n:
                return t
        return totals[-1]

    got = {r["q"]: r["value"] for r in spend_quantiles(purchases).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert lower(q - 0.01) <= v <= lower(q + 0.01)


def test_quantiles_empty(spark):
    empty = spark.createDataFrame([], "username string, amount decimal(18,2)")
    assert spend_quantiles(empty).count() == 0
