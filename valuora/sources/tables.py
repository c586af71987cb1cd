"""Reading the landed input tables.

Each input is one Parquet dataset named after its table inside a data
folder (``<data_dir>/<table>.parquet``). Readers only name the table; the
column selection and filters of each job reach the Parquet scan through
Catalyst (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listing_exports", "detail_payloads", "listing_pages", "description_cache",
    "source_files", "permit_lines", "permit_annual", "home_value_index",
    "zip_income", "mortgage_rates", "city_counties", "adu_base_rents",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
