"""Description jobs: extraction from stored responses and pages, cache upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.operators import descriptions as ops
from valuora.plans.listings import snapshot
from valuora.sources.outputs import publish
from valuora.sources.tables import read_table


def payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.payload_remarks(read_table(spark, data_dir, "detail_payloads"))


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_descriptions(read_table(spark, data_dir, "listing_pages"))


def remarks_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One remarks text per property from stored detail responses."""
    return payload_rows(spark, data_dir)


def remarks_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per URL path from stored listing pages."""
    return page_rows(spark, data_dir)


def description_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot descriptions filled from the cache, payloads and pages.

    The rows are kept as ``enriched_descriptions``, with counts of the texts found
    and still missing, and the texts found go into ``description_cache``.
    """
    description_cache_upsert(spark, data_dir)
    found = F.col("description").isNotNull()
    return publish(spark, data_dir, "enriched_descriptions", lambda: ops.enrich_descriptions(
        snapshot(spark, data_dir), read_table(spark, data_dir, "description_cache"),
        payload_rows(spark, data_dir), page_rows(spark, data_dir)),
        counts=[F.count_if(found & (F.col("description_source") != "listing")).alias("found"),
                F.count_if(~found).alias("missing")])


def description_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings still waiting for a description fetch (at most 700)."""
    return ops.description_backlog(snapshot(spark, data_dir),
                                   read_table(spark, data_dir, "description_cache"))


def description_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description cache merged with newly extracted texts, kept as ``description_cache``."""
    def build():
        found = ops.new_texts(
            ops.payload_texts_by_path(snapshot(spark, data_dir), payload_rows(spark, data_dir)),
            page_rows(spark, data_dir))
        return ops.upsert_cache(read_table(spark, data_dir, "description_cache"), found)
    return publish(spark, data_dir, "description_cache", build)
