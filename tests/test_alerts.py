"""Every buyer's own deals, against a plain search of made-up listings."""

import random

from valuora.operators.alerts import buyer_alerts

LISTING = ("source_path string, line_no int, mls_id string, city string, price double, beds double, "
           "sqft double, value_score double, composite_score double")
BUYER = "buyer long, max_price double, min_beds double, min_sqft double, cities array<string>"


def plain_search(listings, buyer, top_n):
    _, most, beds, sqft, cities = buyer
    if None in (most, beds, sqft, cities):
        return []
    found = [r for r in listings if None not in r[4:7] and r[3] in cities and r[4] <= most
             and r[5] >= beds and r[6] >= sqft]
    good = [r for r in found if r[7] is not None and r[7] >= .05]
    first = sorted(good or found, key=lambda r: (r[8] is None, -(r[8] or 0), r[0], r[1]))
    return [(rank, r[0], r[1]) for rank, r in enumerate(first[:top_n], 1)]


def test_alerts_equal_a_plain_search(spark):
    pick = random.Random(8)
    maybe = lambda value: None if pick.random() < .03 else value
    listings = [(f"p{k % 7}", k, None, maybe(pick.choice("ABCD")), float(pick.randint(1, 40)),
                 maybe(float(pick.randint(1, 5))), maybe(float(pick.randint(8, 30))),
                 maybe(pick.choice([-.1, .04, .05, .2])), maybe(pick.randint(0, 20) / 20)) for k in range(600)]
    buyers = [(k, maybe(float(pick.randint(0, 45))), float(pick.randint(1, 6)), float(pick.randint(5, 31)),
               maybe(pick.sample("ABCDE", pick.randint(1, 4)))) for k in range(150)]
    buyers += [(1000 + k, 30.0, 2.0, 10.0, ["A", "A", "B"]) for k in range(100)]  # one search, many buyers
    args = spark.createDataFrame(listings, LISTING), spark.createDataFrame(buyers, BUYER)
    expected = {(b[0], *row) for b in buyers for row in plain_search(listings, b, 4)}
    for most_limits in (200, 0):  # with and without reducing the listings first
        found = buyer_alerts(*args, top_n=4, most_limits=most_limits).collect()
        assert len(found) == len(expected)
        assert {(r.buyer, r.rank, r.source_path, r.line_no) for r in found} == expected
    assert buyer_alerts(args[0], args[1].limit(0)).count() == 0
    assert buyer_alerts(args[0].limit(0), args[1]).count() == 0
