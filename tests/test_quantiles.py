"""Exact quantiles by selection, against Spark's own percentile."""

import random

import pytest
from pyspark.sql import functions as F

from valuora.functions.stats import summary

SHARES = {"low": 0.05, "median": 0.5, "high": 0.9, "first": 0.0, "last": 1.0}


def compare(df, groups):
    value = F.col("x") / 3
    got = summary(df, [F.count(F.lit(1)).alias("n")], {name: (value, p) for name, p in SHARES.items()}, groups)
    expected = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *(
        F.percentile(value, F.lit(p)).alias(name) for name, p in SHARES.items()))
    assert got.columns == expected.columns
    rows = lambda table: sorted(map(tuple, table.collect()), key=str)
    assert rows(got) == rows(expected)


def test_tiny_groups_ties_and_nulls(spark):
    rng = random.Random(4)
    rows = [("none", None), ("none", None), ("one", 5.0), (None, 1.0), (None, 2.0), ("tied", 7.0), ("tied", 7.0)]
    rows += [(rng.choice("abc"), rng.choice([None, 1.0, 2.0, 2.0, -3.5])) for _ in range(80)]
    df = spark.createDataFrame(rows, "city string, x double")
    compare(df, ["city"])
    compare(df, [])


def test_one_huge_group_among_small_ones(spark):
    x = F.rand(7) * F.when(F.col("id") % 3 == 0, 1000).otherwise(1)
    df = spark.range(0, 400_000, 1, 23).select(
        F.when(F.col("id") % 1000 < 990, "big").otherwise(F.concat(F.lit("c"), F.col("id") % 7)).alias("city"),
        x.alias("x"), (F.col("id") % 5).alias("part")).persist()
    compare(df, ["city"])
    compare(df, ["city", "part"])
    compare(df, [])


@pytest.mark.parametrize("groups, rows", [([], 1), (["city"], 0)])
def test_empty_table(spark, groups, rows):
    df = spark.createDataFrame([], "city string, x double")
    assert summary(df, [], {"median": ("x", 0.5)}, groups).count() == rows
