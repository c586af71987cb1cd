"""Accessory-unit evidence, rent and payment, on the documented examples."""

import pytest
from pyspark.sql import functions as F

from valuora.operators import adu as ops


def scores(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    return [(r.s, r.nb) for r in df.select(ops.keyword_score(F.col("description")).alias("s"),
                                             ops.new_build_flag(F.col("description")).alias("nb"))
            .collect()]


def test_keyword_scores(spark):
    out = scores(spark, ["casita", "Kitchenette", "ADU with kitchenette",
                         "tenant tenant tenant", "lieutenant", None,
                         "mother-in-law suite, new construction", "in-laws welcome"])
    got = [round(s, 6) for s, _ in out]
    assert got == [0.35, 0.65, 0.9, 1.0, 0.0, 0.0, 0.65, 0.0]
    assert [nb for _, nb in out] == [False] * 6 + [True, False]


def test_structural_scores(spark):
    df = spark.createDataFrame([(4.0, 2.0, 2000.0), (3.0, 3.0, 2000.0), (10.0, 6.0, 5200.0),
                                (None, 2.0, 1000.0), (8.0, 8.0, None)],
                               "beds double, baths double, sqft double")
    got = [round(r.s, 6) for r in df.select(
        ops.structural_score(F.col("beds"), F.col("baths"), F.col("sqft")).alias("s")).collect()]
    assert got == [0.0, 0.2, 0.7, 0.0, 0.85]


def test_detection_examples(spark):
    df = spark.createDataFrame([(0.65, 0.2, False), (0.65, 0.2, True), (0.0, 0.45, False)],
                               "adu_keyword_score double, adu_structural_score double, "
                               "new_build boolean")
    got = [(round(r.adu_confidence, 6), r.adu_likely) for r in ops.with_detection(df).collect()]
    assert got == [(0.71, True), (0.355, True), (0.45, False)]


def test_unit_beds_and_rent(spark):
    beds = [None, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 12.0]
    df = spark.createDataFrame([(b,) for b in beds], "beds double")
    got = [r.u for r in df.select(ops.unit_bedrooms(F.col("beds")).alias("u")).collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 5, 5]
    rows = spark.createDataFrame([(4.0, "83208", True), (4.0, "83215", True), (4.0, "99999", True),
                                  (4.0, "83208", False)],
                                 "beds double, zip_code string, adu_likely boolean")
    rents = spark.createDataFrame([("83208", 950.0), ("83215", 1050.0)],
                                  "zip_code string, base_rent double")
    got = [(r.estimated_adu_beds, r.estimated_adu_rent) for r in ops.with_rent(rows, rents).collect()]
    assert sorted(got) == sorted([(2, 1282.0), (2, 1418.0), (2, 1350.0), (0, 0.0)])


def test_mortgage_payment(spark):
    df = spark.createDataFrame([(500000.0, 6.5), (500000.0, 0.0), (0.0, 6.5), (None, 6.5)],
                               "price double, rate double")
    got = [r.p for r in df.select(ops.monthly_payment(F.col("price"), F.col("rate")).alias("p"))
           .collect()]
    assert got[0] == pytest.approx(3002.32, abs=0.005)
    assert got[1] == pytest.approx(475000.0 / 360)
    assert got[2] is None and got[3] is None
