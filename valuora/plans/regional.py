"""Jobs over the regional inputs: permits, home value index, income, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuora.operators import regional as ops
from valuora.session import stage
from valuora.sources.outputs import publish
from valuora.sources.tables import read_table


def permit_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed county-month permit counts of the target state."""
    return ops.permit_monthly_series(read_table(spark, data_dir, "permit_lines"))


def permit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """County permit growth features (recent months and long-run annual), kept by that name."""
    def build():
        monthly = ops.permit_monthly_series(read_table(spark, data_dir, "permit_lines"))
        trend = ops.permit_long_trend(read_table(spark, data_dir, "permit_annual"))
        return ops.permit_features(monthly, trend)
    return publish(spark, data_dir, "permit_features", build)


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.index_long_series(read_table(spark, data_dir, "home_value_index"))


def index_nearest_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and lag, the index observation nearest the lag's target date."""
    return ops.index_nearest_asof(index_series(spark, data_dir))


def price_index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city home value appreciation features, kept by that name."""
    return publish(spark, data_dir, "price_index_features", lambda: ops.price_index_features(
        ops.index_nearest_asof(index_series(spark, data_dir))))


def zip_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP to median household income."""
    return stage(spark, data_dir, "zip_income_table",
                 lambda: ops.zip_income_table(read_table(spark, data_dir, "zip_income")))


def latest_mortgage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current 30-year fixed mortgage rate, in percent."""
    return ops.latest_mortgage_rate(read_table(spark, data_dir, "mortgage_rates"))


def top_income_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 highest-income ZIPs and how many ZIPs rank below them."""
    return ops.top_income_zips(zip_income_table(spark, data_dir))


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """County permit metrics and city index metrics in long form."""
    return ops.regional_summary(permit_features(spark, data_dir),
                                price_index_features(spark, data_dir),
                                read_table(spark, data_dir, "city_counties"))
