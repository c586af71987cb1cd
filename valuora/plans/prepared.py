"""Jobs over the prepared listing table (features plus regional enrichment)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuora.operators import criteria as crit
from valuora.operators import prepare as ops
from valuora.plans import listings, regional
from valuora.session import stage
from valuora.sources.tables import read_table


def untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows before the price outlier trim (materialized)."""
    def build():
        return ops.prepare_untrimmed(
            listings.snapshot(spark, data_dir),
            regional.price_index_features(spark, data_dir),
            regional.permit_features(spark, data_dir),
            regional.zip_income_table(spark, data_dir),
            read_table(spark, data_dir, "city_counties"),
        )
    return stage(spark, data_dir, "prepared_untrimmed", build)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialized prepared listing table."""
    return stage(spark, data_dir, "prepared_listings",
                 lambda: ops.price_trim(untrimmed(spark, data_dir)))


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with engineered features and regional enrichment."""
    return prepared(spark, data_dir)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many prepared rows each regional enrichment matched."""
    return ops.enrichment_coverage(
        prepared(spark, data_dir), regional.price_index_features(spark, data_dir),
        read_table(spark, data_dir, "city_counties"), regional.permit_features(spark, data_dir),
        regional.zip_income_table(spark, data_dir))


def buyer_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings meeting the buyer's criteria."""
    return crit.apply_criteria(prepared(spark, data_dir))


def criteria_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and remaining after each buyer-criteria test."""
    return crit.criteria_funnel(prepared(spark, data_dir))


def explore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings passing the explorer's default filter."""
    return crit.explore_filter(prepared(spark, data_dir))
