"""Listing descriptions from stored detail responses, stored pages and the cache.

Detail responses are JSON (often behind a ``{}&&`` guard prefix) parsed into
Spark's VARIANT type, whose fields are read by path and checked by type, so
an object never passes for a string. Pages carry structured data in
``application/ld+json`` script blocks, extracted with one regular
expression and examined with higher-order array functions, all inside the
JVM. Every merge is keyed (by property id or URL path) and reduces with a
max over an ordering struct, which is associative: the result does not
depend on how the input was split into files or batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuora.functions.parse import property_id_from_url, trailing_property_id, url_path

JSON_GUARD = r"^\{\}&&"
LD_JSON_BLOCK = (r"(?is)<script\b[^>]*\btype\s*=\s*[\"']?application/ld\+json[\"']?[^>]*>"
                 r"(.*?)</script\s*>")
LISTING_TYPES = ("RealEstateListing", "Product")
MIN_TEXT = 10


def variant_string(v: Column, path: str) -> Column:
    """The string at ``path`` of a VARIANT, NULL when absent or not a string."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(v, path, "string"))


def _longer(text: Column, n: int = MIN_TEXT) -> Column:
    return F.when(F.length(text) > n, text)


def _non_empty(text: Column) -> Column:
    return F.when(F.length(text) > 0, text)


def payload_remarks(payloads: DataFrame) -> DataFrame:
    """One remarks text per property: that of its latest usable response."""
    return latest_payload_remarks(payload_candidates(payloads))


def payload_candidates(payloads: DataFrame) -> DataFrame:
    """The remarks each usable stored response yields (one row per response).

    Under ``payload``: the first string over ten characters among
    ``listingRemarks`` and ``publicRecordsInfo.remarks``; else a non-empty
    ``listingRemarks.remarks``; else a non-empty ``listingRemarks.value``.
    A tie in fetch time takes the longer text.
    """
    v = F.try_parse_json(F.regexp_replace(F.col("body"), JSON_GUARD, ""))
    parsed = payloads.filter(F.col("http_status") == 200).select(
        "property_id", "fetched_at", v.alias("v"))
    remarks = F.coalesce(
        _longer(variant_string(F.col("v"), "$.payload.listingRemarks")),
        _longer(variant_string(F.col("v"), "$.payload.publicRecordsInfo.remarks")),
        _non_empty(variant_string(F.col("v"), "$.payload.listingRemarks.remarks")),
        _non_empty(variant_string(F.col("v"), "$.payload.listingRemarks.value")),
    )
    return parsed.select(
        "property_id", "fetched_at", remarks.alias("remarks"),
        F.try_variant_get(F.col("v"), "$.payload.listingId", "bigint").alias("listing_id"),
    ).filter(F.col("remarks").isNotNull())


def latest_payload_remarks(found: DataFrame) -> DataFrame:
    """Per property, the remarks of the latest response (ties: longer text).

    A max over an ordering struct: previous results merged with new
    responses give the same answer as all responses at once.
    """
    best = F.max(F.struct("fetched_at", F.length("remarks").alias("_len"), "remarks",
                          "listing_id"))
    return found.groupBy("property_id").agg(best.alias("_b")).select(
        "property_id", "_b.listing_id", "_b.remarks", "_b.fetched_at")


def page_descriptions(pages: DataFrame) -> DataFrame:
    """One description per URL path from stored pages' structured data."""
    return latest_page_descriptions(page_candidates(pages))


def page_candidates(pages: DataFrame) -> DataFrame:
    """The description each stored page yields (one row per usable page).

    The first block (in page order) that parses, is typed as a listing or
    product (``@type`` a string or a list) and has a string description over
    ten characters wins; the latest fetch of each path is kept.
    """
    blocks = F.regexp_extract_all(F.col("html"), F.lit(LD_JSON_BLOCK), 1)

    def examine(block: Column) -> Column:
        v = F.try_parse_json(block)
        type_node = F.try_variant_get(v, '$["@type"]', "variant")
        type_kind = F.schema_of_variant(type_node)
        as_string = F.try_variant_get(v, '$["@type"]', "string")
        as_list = F.try_variant_get(v, '$["@type"]', "array<string>")
        typed = F.when(type_kind == "STRING", as_string.isin(*LISTING_TYPES)).when(
            type_kind.startswith("ARRAY"),
            F.exists(F.coalesce(as_list, F.array().cast("array<string>")),
                     lambda t: t.isin(*LISTING_TYPES)))
        desc = variant_string(v, "$.description")
        return F.struct(F.coalesce(typed, F.lit(False)).alias("ok"),
                        _longer(desc).alias("description"))

    candidates = F.transform(blocks, examine)
    first = F.try_element_at(
        F.filter(candidates, lambda c: c["ok"] & c["description"].isNotNull()), F.lit(1))
    return pages.filter(F.col("http_status") == 200).select(
        url_path(F.col("url")).alias("url_path"), "fetched_at",
        first["description"].alias("description"),
    ).filter(F.col("description").isNotNull())


def latest_page_descriptions(found: DataFrame) -> DataFrame:
    """Per URL path, the description of the latest fetch (ties: longer text)."""
    best = F.max(F.struct("fetched_at", F.length("description").alias("_len"), "description"))
    return found.groupBy("url_path").agg(best.alias("_b")).select(
        "url_path", "_b.description", "_b.fetched_at")


def listing_urls(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with their URL path and property id."""
    return snapshot.withColumns({
        "url_path": url_path(F.col("url")),
        "property_id": property_id_from_url(F.col("url")),
    })


def payload_texts_by_path(snapshot: DataFrame, payload_rows: DataFrame) -> DataFrame:
    """Payload remarks keyed by the URL paths of snapshot listings.

    A path decides its property id, so one shuffle by that id serves every step.
    """
    paths = (snapshot.select(url_path(F.col("url")).alias("url_path"))
             .withColumn("property_id", trailing_property_id(F.col("url_path")))
             .filter(F.col("property_id").isNotNull()).repartition("property_id").distinct())
    joined = paths.join(payload_rows, "property_id")
    best = F.max(F.struct("fetched_at", F.length("remarks").alias("_len"),
                          F.col("remarks").alias("text")))
    return joined.groupBy("property_id", "url_path").agg(best.alias("_b")).select(
        "url_path", F.col("_b.text").alias("text"), F.col("_b.fetched_at").alias("fetched_at"))


def new_texts(payload_by_path: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Texts found per URL path; a payload text wins over a page text."""
    pages = page_rows.select("url_path", F.col("description").alias("_pg_text"),
                             F.col("fetched_at").alias("_pg_at"))
    pays = payload_by_path.select("url_path", F.col("text").alias("_py_text"),
                                  F.col("fetched_at").alias("_py_at"))
    usable_py = F.length(F.trim(F.col("_py_text"))) > 0
    usable_pg = F.length(F.trim(F.col("_pg_text"))) > 0
    both = pays.join(pages, "url_path", "full_outer")
    return both.select(
        "url_path",
        F.when(usable_py, F.col("_py_text")).when(usable_pg, F.col("_pg_text")).alias("text"),
        F.when(usable_py, F.col("_py_at")).when(usable_pg, F.col("_pg_at")).alias("fetched_at"),
    ).filter(F.col("text").isNotNull())


def upsert_cache(cache: DataFrame, found: DataFrame) -> DataFrame:
    """Merge found texts into the cache by URL path; empty texts never replace."""
    new = found.filter(F.length(F.trim(F.col("text"))) > 0).select(
        F.col("url_path").alias("url"), F.col("text").alias("_new"),
        F.col("fetched_at").alias("_new_at"))
    merged = cache.select("url", "description", "cached_at").join(new, "url", "full_outer")
    use_new = F.col("_new").isNotNull()
    return merged.select(
        "url",
        F.when(use_new, F.col("_new")).otherwise(F.col("description")).alias("description"),
        F.when(use_new, F.col("_new_at")).otherwise(F.col("cached_at")).alias("cached_at"),
    )


def enrich_descriptions(snapshot: DataFrame, cache: DataFrame, payload_rows: DataFrame,
                        page_rows: DataFrame) -> DataFrame:
    """Fill missing descriptions: own text, then cache, payload, page."""
    rows = listing_urls(snapshot)
    c = cache.select(F.col("url").alias("url_path"), F.col("description").alias("_cache"))
    p = payload_rows.select("property_id", F.col("remarks").alias("_payload"))
    g = page_rows.select("url_path", F.col("description").alias("_page"))
    has_url = F.col("url").isNotNull()
    # Both joins by path come first: rows are shuffled once for them, with their texts.
    joined = (rows.join(c, "url_path", "left").join(g, "url_path", "left")
              .join(p, "property_id", "left"))
    cache_t = F.when(has_url, F.col("_cache"))
    pay_t = F.when(has_url, F.col("_payload"))
    page_t = F.when(has_url, F.col("_page"))
    own = F.col("description")
    source = (F.when(own.isNotNull(), "listing").when(cache_t.isNotNull(), "cache")
              .when(pay_t.isNotNull(), "payload").when(page_t.isNotNull(), "page"))
    return joined.select(
        "source_path", "line_no", "mls_id", "url_path",
        F.coalesce(own, cache_t, pay_t, page_t).alias("description"),
        source.alias("description_source"),
    )


def description_backlog(snapshot: DataFrame, cache: DataFrame, limit: int = 700) -> DataFrame:
    """Listings still needing a description fetch, newest exports first."""
    rows = listing_urls(snapshot).filter(
        F.col("description").isNull() & (F.length(F.col("url")) > MIN_TEXT))
    pending = rows.join(cache.select(F.col("url").alias("url_path")), "url_path", "left_anti")
    return (pending.orderBy(F.col("exported_at").desc(), "source_path", "line_no").limit(limit)
            .select("source_path", "line_no", "mls_id", "url", "url_path"))
