"""Hand-sized inputs for the final join (all rows made up for the test)."""

from decimal import Decimal

from enrichkit.plans.customers import final_customers
from enrichkit.plans.layout import PROFILE_COLUMNS
from enrichkit.plans.spend import amount_totals
from enrichkit.plans.visits import site_counts

VISITS = [("ann", "a.example"), ("ann", "a.example"), ("ann", None), ("bob", None),
          ("dee", "b.example"), (None, "c.example")]
TXNS = [("ann", "10.60"), ("ann", "0.30"), ("bob", "-10.90"), ("cy", None),
        ("eve7", "5.00"), ("zed", "1.00"), (None, "4.00")]
PROFILE_NAMES = ["ann12", "a3nn", "bob", "cy9", "dee1", "eve7", "Ann1", "123", None]
EXPECTED = {  # profile username -> (output username, cnt, total)
    "ann12": ("ann", 2, 10), "a3nn": ("ann", 2, 10), "bob": ("bob", 0, -10),
    "cy9": ("cy", None, None), "dee1": ("dee", 1, None), "eve7": ("eve", None, None),
    "Ann1": ("Ann", None, None), "123": ("", None, None), None: (None, None, None),
}


def _inputs(spark):
    visits = spark.createDataFrame(VISITS, "username string, site string")
    txns = spark.createDataFrame([(u, Decimal(a) if a else None) for u, a in TXNS],
                                 "username string, amount decimal(18,2)")
    schema = ", ".join(f"{c} {'bigint' if c in ('dob', 'registered') else 'string'}"
                       for c in PROFILE_COLUMNS)
    rows = []
    for name in PROFILE_NAMES:
        row = {c: None for c in PROFILE_COLUMNS}
        row.update(username=name, nationality="US", email=f"{name}@example.test")
        rows.append(tuple(row[c] for c in PROFILE_COLUMNS))
    profiles = spark.createDataFrame(rows, schema)
    return profiles, visits, txns


def test_final_join_with_count(spark):
    profiles, visits, txns = _inputs(spark)
    out = final_customers(profiles, site_counts(visits), amount_totals(txns), keep_count=True)
    assert out.columns[0] == "username" and out.columns[-2:] == ["cnt", "total"]
    assert len(out.columns) == 27
    got = sorted(((r["email"], (r["username"], r["cnt"], r["total"])) for r in out.collect()),
                 key=str)
    want = sorted(((f"{k}@example.test", v) for k, v in EXPECTED.items()), key=str)
    assert got == want


def test_final_join_drops_count(spark):
    profiles, visits, txns = _inputs(spark)
    out = final_customers(profiles, site_counts(visits), amount_totals(txns))
    assert len(out.columns) == 26 and "cnt" not in out.columns
    assert out.count() == len(PROFILE_NAMES)


def test_count_join_removed_from_plan(spark, capsys):
    profiles, visits, txns = _inputs(spark)
    out = final_customers(profiles, site_counts(visits), amount_totals(txns))
    out.explain("extended")
    text = capsys.readouterr().out
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "count(site" not in optimized


def test_site_counts_and_totals(spark):
    _, visits, txns = _inputs(spark)
    counts = {r[0]: r[1] for r in site_counts(visits).collect()}
    assert counts == {"ann": 2, "bob": 0, "dee": 1, None: 1}
    assert sum(counts.values()) == sum(1 for _, s in VISITS if s is not None)
    totals = {r[0]: r[1] for r in amount_totals(txns).collect()}
    assert totals == {"ann": 10, "bob": -10, "cy": None, "eve7": 5, "zed": 1, None: 4}
