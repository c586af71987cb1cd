"""Monthly market activity and the price index of made-up listings."""

import datetime as dt
import math
import random

import numpy as np

from tests.rows import NEW_HEADER, T0, export_line, exports_frame
from valuora.operators.activity import city_price_index, market_activity
from valuora.operators.listings import listing_snapshot


def test_market_activity(spark):
    day = lambda n: T0 + dt.timedelta(days=n)  # from 6 July 2026
    line = lambda mls_id, n, sold=False, **more: export_line(
        mls_id=mls_id, exported_at=day(n), header=NEW_HEADER, city="Tamsin",
        source_path=f"exports/{n}/tamsin_{'sold' if sold else 'active'}.csv", **more)
    exports = exports_frame(spark, [
        line("A", 0), line("a ", 0), line("A", 40, sold=True, sold_date="August-5-2026"),
        line("A", 70, sold=True, sold_date="August-9-2026"),
        line("B", 0), line("B", 60),
        line("C", 30, sold=True),                                         # never seen unsold
        line("D", 70), line("D", 40, sold=True),                          # offered only after its sale
        line(None, 0), line("E", 0, state="OR"), line("F", 0, overflow="x")])
    rows = market_activity(exports, listing_snapshot(exports)).collect()
    assert {(r.month.month, *r[2:]) for r in rows} == {
        (7, 2, 0, 2, None, None), (8, 0, 3, 2, 2 / 3, 30.0), (9, 0, 0, 1, None, None)}
    assert market_activity(exports.limit(0), listing_snapshot(exports.limit(0))).count() == 0


SALES = "city string, sold_date date, price double, sqft double, beds double, sold boolean"


def test_price_index_equals_least_squares(spark):
    pick = random.Random(3)
    sales = [(city, dt.date(2025, pick.choice([1, 5, 6, 11]), 9), pick.uniform(1e5, 9e5), pick.uniform(800, 4000),
              float(pick.randint(1, 5)), True) for city in "AAAB" for _ in range(40)]
    odd = [("A", None, 1e5, 900.0, 2.0, True), (None, dt.date(2025, 1, 1), 1e5, 900.0, 2.0, True),
           ("A", dt.date(2020, 1, 1), 1e5, 0.0, 2.0, True), ("A", dt.date(2020, 1, 1), 1e5, 900.0, 2.0, False)]
    published = spark.createDataFrame([("A", dt.date(2025, 3, 31), 200.0), ("A", dt.date(2025, 6, 30), 250.0),
                                       ("A", dt.date(2025, 12, 30), 999.0)], "city string, date date, value double")
    found = {(r.city, r.quarter.month): r for r in city_price_index(
        spark.createDataFrame(sales + odd, SALES), published).collect()}
    cells = sorted({(r[0], 3 * ((r[1].month - 1) // 3) + 1) for r in sales})
    x = np.array([[math.log(r[3]), r[4], *((r[0], 3 * ((r[1].month - 1) // 3) + 1) == c for c in cells)]
                  for r in sales])
    effects = dict(zip(cells, np.linalg.lstsq(x, np.log([r[2] for r in sales]), rcond=None)[0][2:]))
    assert set(found) == set(cells) and sum(r.n_sales for r in found.values()) == len(sales)
    for (city, month), effect in effects.items():
        assert math.isclose(found[city, month].index_value, 100 * math.exp(effect - effects[city, 1]), rel_tol=1e-9)
    assert [found["A", m].published_value for m in (1, 4, 10)] == [100, 125, None]


def test_price_index_of_homes_of_one_size(spark):
    sales = [("A", dt.date(2025, m, 1), p, 1000.0, b, True) for m, p, b in [
        (1, 1e5, 2.0), (1, 2e5, 3.0), (4, 2e5, 2.0), (4, 4e5, 3.0)]]
    none = spark.createDataFrame([], "city string, date date, value double")
    rows = city_price_index(spark.createDataFrame(sales, SALES), none).collect()
    assert [round(r.index_value, 6) for r in sorted(rows, key=lambda r: r.quarter)] == [100, 200]
    assert city_price_index(spark.createDataFrame([], SALES), none).count() == 0
