"""Sketch-based variants of the quantile jobs, for inputs too large for exact
percentiles (whose buffers grow with the number of distinct values).

``percentile_approx`` keeps a bounded summary per group and merges partial
summaries across tasks; with accuracy A its rank error is at most n / A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.functions.stats import quantile
from valuora.operators import market
from valuora.operators import prepare as prep
from valuora.operators import scoring
from valuora.plans.prepared import prepared, untrimmed
from valuora.plans.valuation import population

TRIM_ACCURACY = 10_000
MEDIAN_ACCURACY = 10_000
RANGE_ACCURACY = 10_000


def approx_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price outlier trim with sketch percentiles, bounds on every row."""
    return prep.price_trim(untrimmed(spark, data_dir), accuracy=TRIM_ACCURACY,
                           keep_bounds=True).select("source_path", "line_no", "price",
                                                    "lo", "hi")


def approx_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city counts with sketch medians of price and price per sqft."""
    rows = prepared(spark, data_dir).filter(F.col("city").isNotNull()).withColumn(
        "_ppsf", market.price_per_sqft())
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        quantile("price", 0.5, MEDIAN_ACCURACY).alias("median_price"),
        quantile("_ppsf", 0.5, MEDIAN_ACCURACY).alias("median_price_per_sqft"))


def approx_low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier flags with sketch 5th and 95th percentiles."""
    return scoring.low_confidence(population(spark, data_dir), accuracy=RANGE_ACCURACY).select(
        "source_path", "line_no", "low_confidence", "confidence_reason")
