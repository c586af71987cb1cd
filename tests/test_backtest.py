"""The quarterly backtest against separate fits, on made-up sales."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from test_model import SMALL, standardized, training_rows
from tests.helpers import assert_same_rows, duckdb_views
from valuora.operators import backtest
from valuora.operators import model as ops
from valuora.plans import reference_sql, valuation


@pytest.fixture(scope="module")
def sales(spark):
    start = dt.date(2024, 1, 10)
    return training_rows(spark, 150).withColumn("sold_date", F.date_add(
        F.lit(start), (F.col("line_no") * 7 % 300).cast("int"))).persist()


def test_quarters_equal_separate_fits(spark, sales):
    got = {r.quarter: r for r in backtest.valuation_backtest(sales).collect()}
    assert sorted(got) == [dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)]
    for quarter, row in got.items():
        age = F.datediff(F.lit(quarter), F.col("sold_date"))
        known = sales.filter(F.col("sold_date") < F.lit(quarter)).withColumns({
            backtest.DAYS: age, "weight": F.exp(-math.log(2) * age / 180)})
        tested = sales.filter(F.trunc("sold_date", "quarter") == F.lit(quarter)).withColumn(backtest.DAYS, F.lit(0))
        spec, a, b = ops.feature_spec(known), *(df.select("label", "price", "weight", *ops.inputs(df)).toPandas()
                                                for df in (known, tested))
        x, y, w = standardized(spec, a), a["label"].to_numpy(), a["weight"].to_numpy() / a["weight"].mean()
        xm, ym = w @ x / w.sum(), w @ y / w.sum()
        beta = np.linalg.solve((x - xm).T @ (w[:, None] * (x - xm)) + 10 * np.eye(x.shape[1]), (x - xm).T @ (w * (y - ym)))
        smearing = np.exp(y - ym - (x - xm) @ beta).mean()
        price = b["price"].to_numpy()
        error = 100 * (np.exp(ym + (standardized(spec, b) - xm) @ beta) * smearing - price) / price
        assert (row.n_train, row.n_test) == (len(a), len(b))
        assert (row.median_pct_error, row.median_abs_pct_error, row.within_10) == pytest.approx(
            (np.median(error), np.median(abs(error)), 100 * (abs(error) <= 10).mean()), rel=1e-7)


def test_later_sales_change_no_earlier_quarter(spark, sales):
    before = backtest.valuation_backtest(sales.filter("sold_date < '2024-07-01'")).collect()
    assert [tuple(r) for r in before] == [pytest.approx(tuple(r)) for r in backtest.valuation_backtest(
        sales).filter("quarter < '2024-07-01'").collect()]
    assert backtest.valuation_backtest(sales.limit(5)).collect() == []


def test_price_curves(spark, sales):
    train = sales.withColumns({"is_holdout": F.col("line_no") % 5 == 0, "mode": F.lit("sold"),
                               "feat_median_income": (F.col("line_no") % 4) * 1000.0})
    bundle, *_ = ops.train_bundle(train, spark.createDataFrame([("ridge", 0.1)], "candidate string, rmse_mean double"), SMALL)
    rows = backtest.price_response_curves(bundle, train).orderBy("feature", "point").collect()
    assert [(r.feature, r.point) for r in rows] == [(f, k) for f in ("feat_median_income", "sqft") for k in range(1, 21)]
    income, sqft = rows[:20], rows[20:]
    assert (income[0].value, income[-1].value) == (1000.0, 3000.0)
    logs = np.log([r.predicted_price for r in sqft])
    assert np.allclose(np.diff(logs, 2), 0, atol=1e-9) and logs[-1] > logs[0]


def test_deal_backtest_equals_scoring_each_quarter_anew(spark, data_root):
    """Each quarter is scored by the reference SQL on a view of the lines exported by its end."""
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb_views(folder)
    con.execute("CREATE TABLE all_lines AS SELECT * FROM listing_exports")
    starts = [r[0] for r in con.execute(
        "SELECT DISTINCT date_trunc('quarter', exported_at)::DATE FROM all_lines ORDER BY 1").fetchall()]
    lines = "WITH " + reference_sql.TYPED_LINES.strip() + " SELECT * FROM typed WHERE reason IS NULL AND mls_id IS NOT NULL"
    con.execute(f"CREATE TABLE typed_all AS {lines}")
    parts = []
    for start, following in zip(starts, starts[1:]):
        con.execute(f"CREATE OR REPLACE VIEW listing_exports AS SELECT * FROM all_lines WHERE exported_at < '{following}'")
        scored = "WITH " + reference_sql.SCORED.strip()
        if con.execute(f"{scored} SELECT count(*) FROM fit_rows").fetchone()[0] < 30:
            continue
        parts.append(con.execute(f"""{scored}, offered AS (
            SELECT mls_id FROM typed_all WHERE exported_at < '{following}' GROUP BY mls_id
            HAVING bool_or(NOT sold AND exported_at >= '{start}') AND NOT bool_or(sold)),
          sales AS (
            SELECT mls_id, arg_min(price, (exported_at, source_path, line_no)) AS paid FROM typed_all
            WHERE sold AND price IS NOT NULL AND exported_at >= '{following}' GROUP BY mls_id)
          SELECT DATE '{start}' AS quarter, CASE WHEN pct_below_market >= 10 THEN 'high'
              WHEN pct_below_market >= 5 THEN 'medium' WHEN pct_below_market > 0 THEN 'low' ELSE 'none' END AS band,
            count(*) AS n_listings, count(paid) AS n_sold, quantile_cont(100 * (paid - price) / price, 0.5) AS vs_asking,
            quantile_cont(100 * (paid - predicted_price) / predicted_price, 0.5) AS vs_predicted
          FROM scored JOIN offered USING (mls_id) LEFT JOIN sales USING (mls_id) GROUP BY ALL""").df())
    found = valuation.deal_backtest(spark, folder).toPandas()
    assert len(found) and found["n_sold"].sum()
    assert_same_rows(found, pd.concat(parts))
