"""Permit growth, nearest as-of index lookup, income parsing, rates."""

import datetime as dt

import pytest

from valuora.operators import regional as ops


def months_back(latest: dt.date, k: int) -> dt.date:
    y, m = divmod(latest.year * 12 + latest.month - 1 - k, 12)
    return dt.date(y, m + 1, 1)


def test_permit_growth_worked_example(spark):
    latest = dt.date(2026, 10, 1)
    rows = [("f", i, "001", "A", months_back(latest, i), 20 if i < 12 else 10) for i in range(48)]
    rows += [("f", 100, "003", "B", months_back(latest, 60), 5)]
    monthly = spark.createDataFrame(rows, "file_name string, line_no int, county_fips string, "
                                          "county_name string, month date, permits_1unit long")
    out = {r.county_fips: r for r in ops.permit_recent_growth(monthly).collect()}
    assert out["001"].permits_last12m == 240
    assert out["001"].permits_yoy_growth == 1.0
    assert out["001"].permits_3yr_cagr == pytest.approx(0.1006)
    assert (out["003"].permits_last12m, out["003"].permits_yoy_growth,
            out["003"].permits_3yr_cagr) == (0, 0.0, -1.0)


def test_permit_lines_filtering(spark):
    lines = [("co2610c.txt", 1, "Survey,FIPS"), ("co2610c.txt", 3, ""),
             ("co2610c.txt", 4, "202610,16,1,4,8, Alder County ,12,12,1"),
             ("co2610c.txt", 5, "202610,16,003,4,8,Basalt County,n/a,0,0"),
             ("co2610c.txt", 6, "2026M7,16,005,4,8,Caldera County,3,3,0"),
             ("co2610c.txt", 7, "202610,41,001,4,8,Other,3,3,0"),
             ("co2610c.txt", 8, "202610,16,007,4"),
             ("co2610y.txt", 4, "202610,16,001,4,8,Alder County,99,99,1")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    out = sorted((r.county_fips, r.county_name, r.permits_1unit)
                 for r in ops.permit_monthly_series(df).collect())
    assert out == [("001", "Alder County", 12), ("003", "Basalt County", 0)]


def test_nearest_asof_tie_takes_later(spark):
    series = spark.createDataFrame(
        [("X", dt.date(2026, 6, 1), 1.0), ("X", dt.date(2026, 7, 1), 2.0),
         ("X", dt.date(2026, 9, 16), 3.0)], "city string, date date, value double")
    out = {r.lag_months: r for r in ops.index_nearest_asof(series, lags=(0, 3)).collect()}
    assert out[3].target_date == dt.date(2026, 6, 16)
    assert out[3].obs_date == dt.date(2026, 7, 1)
    assert out[0].value == 3.0


def test_zip_income_parsing(spark):
    df = spark.createDataFrame(
        [("Median", "250,000+", "1", "-", "1", "2,500-", "1", "112,345", "1")],
        "label_grouping string, zcta5_83001_estimate string, zcta5_83001_margin_of_error string, "
        "zcta5_83002_estimate string, zcta5_83002_margin_of_error string, "
        "zcta5_83003_estimate string, zcta5_83003_margin_of_error string, "
        "zcta5_83004_estimate string, zcta5_83004_margin_of_error string")
    out = sorted(map(tuple, ops.zip_income_table(df).collect()))
    assert out == [("83001", 250000.0), ("83004", 112345.0)]


def test_latest_rate(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 12, 24), "6.50"), (dt.date(2026, 12, 31), "."),
         (dt.date(2026, 12, 17), "6.7"), (dt.date(2026, 12, 24), "6.70")],
        "observation_date date, mortgage30us string")
    r = ops.latest_mortgage_rate(df).first()
    assert r.rate_pct == pytest.approx(6.6) and r.as_of_date == dt.date(2026, 12, 24)
    empty = spark.createDataFrame([(dt.date(2026, 1, 1), ".")],
                                  "observation_date date, mortgage30us string")
    r = ops.latest_mortgage_rate(empty).first()
    assert r.rate_pct == 6.5 and r.as_of_date is None
