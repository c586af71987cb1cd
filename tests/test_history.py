"""Listing periods, deal changes, comparable sales, histograms and affordability."""

import datetime as dt
import math
import random
import statistics

import pandas as pd
from pyspark.sql import functions as F

from tests.rows import T0, export_line, exports_frame
from valuora.operators import comparables
from valuora.operators.adu import affordability_trend
from valuora.operators.comparables import comparable_sales
from valuora.operators.history import deal_changes, listing_history
from valuora.operators.market import histograms


def test_listing_history(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    line = lambda n, price, status, **more: export_line(
        mls_id="A", exported_at=day(n), price=price, status=status, source_path=f"p{n}", **more)
    rows = listing_history(exports_frame(spark, [
        line(0, None, "Active"), line(1, "100", " ACTIVE "), line(2, None, None), line(3, "90", "Active"),
        line(3, "80", "Active", line_no=2), line(3, "90", "Active"), line(4, "100", "Active"),
        line(5, "70", "Sold", overflow="extra"), export_line(mls_id=" "),
    ])).collect()
    found = [((r.valid_from - T0).days, r.valid_to and (r.valid_to - T0).days, r.status, r.price,
              r.price_change, r.n_exports) for r in sorted(rows, key=lambda r: r.valid_from)]
    assert found == [(0, 1, "active", None, None, 1), (1, 3, "active", 100, None, 2),
                     (3, 4, "active", 90, -10, 1), (4, None, "active", 100, 10, 1)]


def test_deal_changes(spark):
    schema = "source_path string, line_no int, mls_id string, rank int, price double"
    before = spark.createDataFrame([("a", 1, "A", 1, 10.0), ("b", 1, None, 2, 20.0),
                                    ("c", 1, "C", 3, 30.0)], schema)
    now = spark.createDataFrame([("z", 9, "A", 2, 9.0), ("b", 1, None, 1, 20.0),
                                 ("b", 2, None, 3, 5.0)], schema)
    assert sorted(map(tuple, deal_changes(before, now).collect())) == [
        ("b", 1, None, "kept", 2, 1, 20.0, 20.0), ("b", 2, None, "new", None, 3, None, 5.0),
        ("c", 1, "C", "gone", 3, None, 30.0, None), ("z", 9, "A", "kept", 1, 2, 10.0, 9.0)]
    assert {r.change for r in deal_changes(before.limit(0), now).collect()} == {"new"}


def kilometres(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x[4:6])) for x in (a, b))
    cosine = math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)
    return 6371 * math.acos(max(-1, min(1, cosine)))


def test_comparable_sales_match_brute_force(spark):
    pick = random.Random(5)
    homes = [(f"s{k}", k, float(pick.randint(900, 2600)), float(pick.randint(1, 5)),
              lat + pick.uniform(-.15, .15), (lon + pick.uniform(-.2, .2) + 180) % 360 - 180, 1e5 + k)
             for k in range(900) for lat, lon in [pick.choice([(41.5, -113.9), (-65, 179.95), (.05, .1)])]]
    odd = [("n", 1, None, 3.0, 41.5, -113.9, 1.0), ("z", 1, 1500.0, 3.0, 0.0, 0.0, 1.0)]
    schema = ("source_path string, line_no int, sqft double, beds double, latitude double, "
              "longitude double, price double")
    listings, sales = homes[:150], homes[150:]
    found = {}
    for r in comparable_sales(spark.createDataFrame(listings + odd, schema),
                              spark.createDataFrame(sales + odd, schema)).collect():
        found.setdefault(r.source_path, {})[r.rank] = (r.sale_source_path, r.comp_value)
    expected = {}
    for a in listings:
        near = sorted((kilometres(a, b), b) for b in sales if abs(b[2] - a[2]) <= .2 * a[2]
                      and abs(b[3] - a[3]) <= 1 and kilometres(a, b) <= 10)[:5]
        if near:
            value = a[2] * statistics.median(b[6] / b[2] for _, b in near)
            expected[a[0]] = {k: (b[0], value) for k, (_, b) in enumerate(near, 1)}
    assert {k: {i: v[0] for i, v in x.items()} for k, x in found.items()} == {
        k: {i: v[0] for i, v in x.items()} for k, x in expected.items()}
    assert all(math.isclose(v[1], expected[k][i][1]) for k, x in found.items() for i, v in x.items())


def test_dense_sales_are_not_all_compared(spark, monkeypatch):
    pick = random.Random(6)
    homes = [(f"s{k}", k, 1500.0 + k % 50, 3.0, pick.uniform(41.5, 41.54), pick.uniform(-113.9, -113.86), 1e5)
             for k in range(2200)]
    homes += [(f"t{k}", k, 1500.0, 3.0, 41.52, -113.88, 1e5) for k in range(800)]  # one tower of equal homes
    schema = ("source_path string, line_no int, sqft double, beds double, latitude double, "
              "longitude double, price double")
    compared, exact = spark.sparkContext.accumulator(0), comparables.distance_km

    @F.pandas_udf("double")
    def counted(distance: pd.Series) -> pd.Series:
        compared.add(len(distance))
        return distance

    monkeypatch.setattr(comparables, "distance_km", lambda *at: counted(exact(*at)))
    found = comparable_sales(spark.createDataFrame(homes[:200], schema), spark.createDataFrame(homes[200:], schema))
    assert found.count() == 200 * 5
    assert compared.value < 200 * len(homes) / 5, compared.value


def test_histograms(spark):
    values = spark.createDataFrame(
        [("m", "A", 0.0), ("m", "A", 5.0), ("m", None, 10.0), ("m", "B", None), ("e", "A", 3.0)],
        "measure string, city string, value double")
    rows = sorted(((r.measure, r.level, r.bin, r.lo, r.hi, r["count"], r.density)
                   for r in histograms(values, {"m": 2, "e": 4}).collect()), key=str)
    assert rows == [("e", "city", 1, 3, 3, 1, None), ("e", "overall", 1, 3, 3, 1, None),
                    ("m", "city", 1, 0, 5, 1, .1), ("m", "city", 2, 5, 10, 1, .1),
                    ("m", "overall", 1, 0, 5, 1, 1 / 15), ("m", "overall", 2, 5, 10, 2, 2 / 15)]


def test_affordability_trend(spark):
    sales = spark.createDataFrame(
        [("A", dt.date(2025, 3, 9), 100000.0, 0.0), ("A", dt.date(2025, 3, 1), 300000.0, 60000.0),
         ("A", dt.date(2024, 1, 1), 100000.0, 0.0), (None, dt.date(2025, 3, 1), 1.0, 1.0)],
        "city string, sold_date date, price double, feat_median_income double")
    rates = spark.createDataFrame([("2025-02-20", "9"), ("2025-03-31", "5"), ("2025-03-31", "7"),
                                   ("2025-04-01", "1"), ("2025-03-31", ".")],
                                  "observation_date string, mortgage30us string")
    early, late = sorted(affordability_trend(sales, rates).collect(), key=lambda r: r.month)
    assert (early.rate_pct, early.median_income, early.payment_share) == (6.5, None, None)
    assert (late.n_sales, late.median_price, late.rate_pct, late.median_income) == (2, 2e5, 6, 6e4)
    # A loan of 190,000 at 6% over 30 years costs 1,139.15 a month.
    assert math.isclose(late.monthly_payment, 1139.15, abs_tol=.01)
    assert math.isclose(late.payment_share, 100 * 12 * 1139.146 / 60000, rel_tol=1e-5)
