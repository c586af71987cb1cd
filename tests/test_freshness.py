"""Source freshness and feed calendars on a manifest the tests build."""

import datetime as dt

from valuora.operators import freshness as ops


def manifest(spark, rows):
    return spark.createDataFrame(rows, "path string, source string, modified_at timestamp_ntz, "
                                       "size_bytes long")


def index(spark):
    return spark.createDataFrame([(1, 10.0, None)], "region_id long, value_2026_10_31 double, "
                                                    "value_2026_11_30 double")


def test_permit_age_at_limit(spark):
    m = manifest(spark, [("permits/co2601c.txt", "permits", dt.datetime(2026, 2, 18), 1)])
    for day, stale in ((17, False), (18, True)):
        rows = {r.source: r for r in ops.source_freshness(
            m, index(spark), as_of=dt.datetime(2026, 3, day)).collect()}
        assert rows["permits"].age_days == (45 if day == 17 else 46)
        assert rows["permits"].is_stale is stale
        assert rows["listings"].is_stale and rows["listings"].age_days is None
        assert rows["price_index"].latest == "2026-10-31"


def test_income_vintage_due(spark):
    m = manifest(spark, [("income/median_income_by_zip_2024.csv", "income",
                          dt.datetime(2025, 12, 1), 1)])
    for as_of, due in ((dt.datetime(2026, 9, 30), []), (dt.datetime(2026, 10, 1), ["2025"])):
        rows = ops.due_periods(m, as_of=as_of).collect()
        assert [r.period for r in rows if r.source == "income"] == due
        assert len([r for r in rows if r.source == "permits"]) == 4
