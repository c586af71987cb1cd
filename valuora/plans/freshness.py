"""Freshness audit and feed calendar jobs over the landed-file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.operators import freshness as ops
from valuora.sources.outputs import publish
from valuora.sources.tables import read_table


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.source_freshness(read_table(spark, data_dir, "source_files"),
                                read_table(spark, data_dir, "home_value_index"))


def source_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's newest data, its age and whether it is stale, kept as ``source_freshness``."""
    return publish(spark, data_dir, "source_freshness", lambda: _audit(spark, data_dir).select(
        "source", "latest", "age_days", "limit_days", "is_stale"), counts=[F.count_if("is_stale").alias("stale")])


def stale_sources(spark: SparkSession, data_dir: str, exclude_listings: bool = False,
                  listing_limit_hours: float | None = None) -> DataFrame:
    """Only the stale sources."""
    return ops.stale_sources(_audit(spark, data_dir), exclude_listings=exclude_listings,
                             listing_limit_hours=listing_limit_hours)


def feed_due_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit months and income vintage due for loading."""
    return ops.due_periods(read_table(spark, data_dir, "source_files"))
