"""The listing snapshot as CSV files by city and status.

Each run writes a complete new version beside the earlier ones, and readers take
the latest finished one. Nothing is doubled, vanished cities are gone, and a run
that fails leaves the version before it in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuora.streaming.versions import VersionedTable

# Cells are quoted and line ends fixed, so that breaks, blanks and quotes in text survive.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def city_slug() -> Column:
    """The city in lower case with blanks as underscores, null without a city."""
    return F.nullif(F.replace(F.lower("city"), F.lit(" "), F.lit("_")), F.lit(""))


def publish_city_files(snapshot: DataFrame, folder: str) -> DataFrame:
    """Write ``snapshot`` as CSV below ``folder`` and return the rows read back.

    They also have their ``city_slug``. Empty text comes back as null. Large
    cities are split over several files.
    """
    versions = VersionedTable(snapshot.sparkSession, folder)
    path = versions.new_path((versions.latest() or 0) + 1)
    rows = snapshot.withColumns({"city_slug": city_slug(), "status": F.col("sold")})
    (rows.hint("rebalance", "city_slug", "status").write.partitionBy("city_slug", "status")
     .options(**CSV_FORMAT, quoteAll=True).csv(path))
    return read_city_files(snapshot, folder)


def read_city_files(snapshot: DataFrame, folder: str) -> DataFrame | None:
    """The latest finished files below ``folder``, with the columns of ``snapshot``, if there are any."""
    spark, versions = snapshot.sparkSession, VersionedTable(snapshot.sparkSession, folder)
    if versions.latest() is None:
        return None
    rows = snapshot.withColumns({"city_slug": city_slug(), "status": F.col("sold")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    back = spark.read.options(**CSV_FORMAT, multiLine=True).schema(schema).csv(versions.path(versions.latest()))
    return back.select(*(F.nullif(f.name, F.lit("")).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else f.name
                         for f in schema if f.name != "status"))


def city_file_summary(rows: DataFrame) -> DataFrame:
    """What the published files hold per city and status."""
    return rows.groupBy("city_slug", "sold").agg(
        F.count("*").alias("n_listings"), F.count("price").alias("n_priced"),
        F.count("description").alias("n_described"), F.max("exported_at").alias("latest_exported_at"))
