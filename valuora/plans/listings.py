"""Jobs over the landed listing export lines.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame. The listing snapshot is materialized once per session
and folder; everything downstream reads the written snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.operators import history
from valuora.operators import listings as ops
from valuora.session import input_signature, stage
from valuora.sources.city_files import city_file_summary, city_slug, publish_city_files, read_city_files
from valuora.sources.outputs import output_folder, publish
from valuora.sources.tables import read_table


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_exports")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialized listing snapshot (one typed row per listing)."""
    return stage(spark, data_dir, "listing_snapshot",
                 lambda: ops.listing_snapshot(exports(spark, data_dir)))


def listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, deduplicated row per listing, read from every export line.

    Kept as ``listing_snapshot``, split by city and by whether homes are sold.
    """
    return publish(spark, data_dir, "listing_snapshot", lambda: snapshot(spark, data_dir),
                   split_by={"city_slug": city_slug(), "status": F.when(F.col("sold"), "sold").otherwise("active")})


def export_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the snapshot rejects, with the reason, kept as ``quarantined_lines``."""
    return publish(spark, data_dir, "quarantined_lines", lambda: ops.quarantined_lines(exports(spark, data_dir)))


def city_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings, their canonical names and line counts."""
    return ops.city_name_audit(exports(spark, data_dir))


def dedup_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-less export lines deduplicated by place, price and beds."""
    return ops.dedup_by_address(exports(spark, data_dir))


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest export file per city and status."""
    return ops.current_inventory(exports(spark, data_dir))


def listing_inventory_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings and exact line counts per city and month."""
    return ops.inventory_by_month(exports(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cuts and status changes of every listing, as periods."""
    return history.listing_history(exports(spark, data_dir))


def city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot as CSV by city and status, and count what the files hold.

    There is one set of files per state of the inputs; a repeated run reads it.
    """
    folder = f"{output_folder(spark, data_dir, 'city_files')}/{input_signature(spark, data_dir)[:16]}"
    rows = snapshot(spark, data_dir)
    return city_file_summary(read_city_files(rows, folder) or publish_city_files(rows, folder))
