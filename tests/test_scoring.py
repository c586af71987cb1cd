"""Scoring steps and the distributed ranker."""

import pytest
from pyspark.sql import functions as F

from valuora.functions.stats import minmax_norm, normal_quantile
from valuora.operators import scoring
from valuora.operators.prepare import price_trim
from valuora.operators.ranking import rank_rows


def test_price_trim_bounds(spark):
    df = spark.createDataFrame([(p,) for p in (100e3, 200e3, 300e3, 1000e3)], "price double")
    kept = price_trim(df, keep_bounds=True).collect()
    assert sorted(r.price for r in kept) == [200e3, 300e3]
    assert kept[0].lo == pytest.approx(103e3) and kept[0].hi == pytest.approx(979e3)


def test_market_normalize_needs_ten_ratios(spark):
    def run(n):
        rows = [(float(200 + i), 100.0) for i in range(n)] + [(100.0, None)]
        df = spark.createDataFrame(rows, "price double, pred double")
        return sorted(r.predicted_price for r in scoring.market_normalize(df).collect()
                      if r.predicted_price is not None)
    assert run(9) == [100.0] * 9
    assert run(10)[0] == pytest.approx(100.0 * 2.045)


def test_minmax_constant_and_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    stats = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [r.n for r in df.crossJoin(stats).select(
        minmax_norm(F.col("x"), F.col("lo"), F.col("hi")).alias("n")).collect()]
    assert got == [0.0, 0.0, 0.0]
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    stats = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [r.n for r in df.crossJoin(stats).select(
        minmax_norm(F.col("x"), F.col("lo"), F.col("hi")).alias("n")).collect()]
    assert got == [0.0, 1.0, None]


def test_top_deals_fallback(spark):
    schema = "source_path string, line_no int, value_score double, composite_score double"
    two = spark.createDataFrame([("a", i, 0.1 if i < 2 else 0.0, i / 10) for i in range(8)], schema)
    assert [r.line_no for r in scoring.top_deals(two, top_n=5).collect()] == [1, 0]
    none = spark.createDataFrame([("a", i, 0.0, i / 10) for i in range(8)] + [("a", 9, 0.0, None)],
                                 schema)
    got = scoring.top_deals(none, top_n=5).orderBy("rank").collect()
    assert [r.line_no for r in got] == [7, 6, 5, 4, 3] and [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_low_confidence_reason(spark):
    rows = [(float(1000 + i), 300000.0 + i, 5000.0) for i in range(40)]
    rows += [(99999.0, 300000.0, 5000.0), (None, None, None)]
    df = spark.createDataFrame(rows, "sqft double, price double, lot_sqft double")
    out = scoring.low_confidence(df).collect()
    flagged = [r for r in out if r.low_confidence]
    assert len(flagged) == 1 and flagged[0].confidence_reason == "sqft out-of-range"
    assert sum(r.confidence_reason == "" for r in out) == 41


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_rows_matches_row_number(spark, partitions):
    df = spark.range(500).select((F.col("id") % 7).alias("g"),
                                 F.xxhash64("id").alias("h"), "id")
    ranked = rank_rows(df, [F.col("h").asc(), F.col("id").asc()], "r", group_cols=["g"],
                       num_partitions=partitions)
    from pyspark.sql.window import Window
    expected = df.withColumn("r", F.row_number().over(
        Window.partitionBy("g").orderBy("h", "id")))
    assert sorted(map(tuple, ranked.select("id", "r").collect())) == \
        sorted(map(tuple, expected.select("id", "r").collect()))


def test_normal_quantile(spark):
    from statistics import NormalDist
    ps = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.7, 0.98, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(normal_quantile(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)
