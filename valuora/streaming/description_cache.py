"""Keep the description cache current as stored responses and pages arrive.

Both inputs are file streams. Each arriving response or page is reduced,
row by row inside the stream, to the text it yields; ``foreachBatch`` then
merges those texts into the state (per property or URL path, the text of
the latest fetch, ties to the longer text: a max over an ordering struct,
so batch order and split do not matter) and writes the merged cache as a
new committed version. The starting cache is never modified; every version
is the starting cache upserted with the texts found so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuora.operators import descriptions as ops
from valuora.streaming.versions import VersionedTable

TEXT_COLUMNS = ["kind", "property_id", "url_path", "fetched_at", "text", "listing_id"]


def payload_texts(payloads: DataFrame) -> DataFrame:
    return ops.payload_candidates(payloads).select(
        F.lit("payload").alias("kind"), "property_id",
        F.lit(None).cast("string").alias("url_path"), "fetched_at",
        F.col("remarks").alias("text"), "listing_id")


def page_texts(pages: DataFrame) -> DataFrame:
    return ops.page_candidates(pages).select(
        F.lit("page").alias("kind"), F.lit(None).cast("long").alias("property_id"),
        "url_path", "fetched_at", F.col("description").alias("text"),
        F.lit(None).cast("long").alias("listing_id"))


def reduce_texts(texts: DataFrame) -> DataFrame:
    """Per (kind, key): the text of the latest fetch, ties to the longer text."""
    best = F.max(F.struct("fetched_at", F.length("text").alias("_len"), "text", "listing_id"))
    return texts.groupBy("kind", "property_id", "url_path").agg(best.alias("_b")).select(
        "kind", "property_id", "url_path", "_b.fetched_at", "_b.text", "_b.listing_id")


def cache_from_texts(cache: DataFrame, snapshot: DataFrame, texts: DataFrame) -> DataFrame:
    """The starting cache upserted with the reduced texts."""
    pays = texts.filter(F.col("kind") == "payload").select(
        "property_id", "listing_id", F.col("text").alias("remarks"), "fetched_at")
    pages = texts.filter(F.col("kind") == "page").select(
        "url_path", F.col("text").alias("description"), "fetched_at")
    found = ops.new_texts(ops.payload_texts_by_path(snapshot, pays), pages)
    return ops.upsert_cache(cache, found)


class CacheUpdater:
    """The per-batch work of the cache stream (callable by ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, state_dir: str, cache: DataFrame,
                 snapshot: DataFrame):
        self.texts = VersionedTable(spark, f"{state_dir}/texts")
        self.caches = VersionedTable(spark, f"{state_dir}/cache")
        self.cache = cache
        self.snapshot = snapshot

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        base = self.texts.latest_before(batch_id)
        rows = batch.select(*TEXT_COLUMNS)
        if base is not None:
            rows = self.texts.read(base).select(*TEXT_COLUMNS).unionByName(rows)
        texts = self.texts.write(reduce_texts(rows), batch_id)
        self.caches.write(cache_from_texts(self.cache, self.snapshot, texts), batch_id)

    def current_cache(self) -> DataFrame:
        v = self.caches.latest()
        return self.cache.select("url", "description", "cached_at") if v is None \
            else self.caches.read(v)


def start_cache_stream(spark: SparkSession, payload_dir: str, payload_schema, page_dir: str,
                       page_schema, cache: DataFrame, snapshot: DataFrame, state_dir: str,
                       checkpoint_location: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> tuple[StreamingQuery, CacheUpdater]:
    """Start one stream over both landing folders, updating the cache per batch."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    texts = payload_texts(reader(payload_schema).parquet(payload_dir)).unionByName(
        page_texts(reader(page_schema).parquet(page_dir)))
    updater = CacheUpdater(spark, state_dir, cache, snapshot)
    writer = texts.writeStream.foreachBatch(updater).option("checkpointLocation",
                                                            checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), updater
