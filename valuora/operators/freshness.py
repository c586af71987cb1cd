"""Data freshness and feed calendars from the landed-file manifest.

The manifest (``source_files``: path, source, modified time, size) stands in
for directory listings, so freshness is a grouped aggregate over a table
rather than a walk over a file system. ``as_of`` is a parameter; nothing
reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = dt.datetime(2027, 1, 1, 0, 0)
SNAPSHOT_PATH = "exports/all_listings_raw.csv"
MONTHLY_PERMIT_NAME = r"(?:^|/)co(\d{2})(\d{2})c\.txt$"


@dataclass(frozen=True)
class FreshnessLimits:
    """Maximum age in days per source; ``None`` turns a check off."""

    listings: int | None = 1
    permits: int | None = 45
    price_index: int | None = 45
    income: int | None = 400


def _visible(manifest: DataFrame, as_of: dt.datetime) -> DataFrame:
    return manifest.filter(F.col("modified_at") <= F.lit(as_of))


def _days_between(start: Column, as_of: dt.datetime) -> Column:
    seconds = F.unix_timestamp(F.lit(as_of).cast("timestamp")) - F.unix_timestamp(
        start.cast("timestamp"))
    return F.floor(seconds / 86400).cast("int")


def newest_file(manifest: DataFrame, source: str, path_filter: Column | None = None) -> DataFrame:
    rows = manifest.filter(F.col("source") == source)
    if path_filter is not None:
        rows = rows.filter(path_filter)
    return rows.agg(F.max(F.struct("modified_at", "path")).alias("_n")).select(
        F.col("_n.path").alias("latest"), F.col("_n.modified_at").alias("_ref"))


def latest_permit_month(manifest: DataFrame) -> DataFrame:
    """The last day of the newest month among monthly permit file names."""
    yy = F.regexp_extract("path", MONTHLY_PERMIT_NAME, 1)
    mm = F.regexp_extract("path", MONTHLY_PERMIT_NAME, 2)
    month = F.try_to_date(F.concat(F.lit("20"), yy, mm, F.lit("01")), "yyyyMMdd")
    rows = manifest.filter(F.col("source") == "permits").select(month.alias("_m")).filter(
        F.col("_m").isNotNull())
    return rows.agg(F.last_day(F.max("_m")).alias("_d")).select(
        F.date_format("_d", "yyyy-MM-dd").alias("latest"), F.col("_d").alias("_ref"))


def latest_index_date(index_wide: DataFrame) -> DataFrame:
    """The newest month-end column of the wide index that holds any value."""
    cols = [c for c in index_wide.columns if c.startswith("value_")]
    filled = index_wide.agg(*[F.count(c).alias(c) for c in cols])
    long = filled.unpivot([], cols, "_col", "_n").filter(F.col("_n") > 0)
    dated = long.select(F.try_to_date(F.regexp_extract("_col", r"^value_(.*)$", 1),
                                      "yyyy_MM_dd").alias("_d"))
    return dated.agg(F.max("_d").alias("_d")).select(
        F.date_format("_d", "yyyy-MM-dd").alias("latest"), F.col("_d").alias("_ref"))


def source_freshness(manifest: DataFrame, index_wide: DataFrame,
                     as_of: dt.datetime = AS_OF,
                     limits: FreshnessLimits = FreshnessLimits()) -> DataFrame:
    """One row per source: newest data, its age in days and whether it is stale.

    A source with its limit set to ``None`` is left out.
    """
    visible = _visible(manifest, as_of)
    parts = {
        "listings": newest_file(visible, "listings", F.col("path") != SNAPSHOT_PATH),
        "permits": latest_permit_month(visible),
        "price_index": latest_index_date(index_wide),
        "income": newest_file(visible, "income", F.col("path").endswith(".csv")),
    }
    rows = None
    for order, (name, frame) in enumerate(parts.items()):
        limit = getattr(limits, name)
        if limit is None:
            continue
        age = _days_between(F.col("_ref"), as_of)
        row = frame.select(
            F.lit(order).alias("_order"), F.lit(name).alias("source"), "latest",
            F.when(F.col("_ref").isNotNull(), age).alias("age_days"),
            F.lit(limit).cast("int").alias("limit_days"),
            F.col("_ref").cast("timestamp").alias("_ref_time"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn(
        "is_stale", F.coalesce(F.col("age_days") > F.col("limit_days"), F.lit(True)))


def stale_sources(freshness: DataFrame, as_of: dt.datetime = AS_OF,
                  exclude_listings: bool = False,
                  listing_limit_hours: float | None = None) -> DataFrame:
    """The stale subset; the listing feed can be left out or judged in hours."""
    stale = F.col("is_stale")
    if listing_limit_hours is not None:
        hours = (F.unix_timestamp(F.lit(as_of).cast("timestamp"))
                 - F.unix_timestamp(F.col("_ref_time"))) / 3600.0
        by_hours = F.coalesce(hours > listing_limit_hours, F.lit(True))
        stale = F.when(F.col("source") == "listings", by_hours).otherwise(stale)
    rows = freshness.filter(stale)
    if exclude_listings:
        rows = rows.filter(F.col("source") != "listings")
    return rows.select("source", "latest", "age_days", "limit_days")


def due_periods(manifest: DataFrame, as_of: dt.datetime = AS_OF,
                months_ahead: int = 3, annual_release_month: int = 10) -> DataFrame:
    """Permit months and the income vintage to load next.

    Monthly: the months after the newest held one, or, with none held, the
    month of ``as_of`` and the ones before it. Annual: last year's vintage
    from the release month on, else the one before, if newer than held.
    """
    visible = _visible(manifest, as_of)
    yy = F.regexp_extract("path", MONTHLY_PERMIT_NAME, 1)
    mm = F.regexp_extract("path", MONTHLY_PERMIT_NAME, 2)
    month = F.try_to_date(F.concat(F.lit("20"), yy, mm, F.lit("01")), "yyyyMMdd")
    held = (visible.filter(F.col("source") == "permits").select(month.alias("_m"))
            .agg(F.max("_m").alias("_latest")))
    as_of_month = dt.date(as_of.year, as_of.month, 1)
    offsets = F.when(
        F.col("_latest").isNotNull(),
        F.transform(F.sequence(F.lit(1), F.lit(months_ahead)),
                    lambda k: F.add_months(F.col("_latest"), k)),
    ).otherwise(F.transform(F.sequence(F.lit(-months_ahead), F.lit(0)),
                            lambda k: F.add_months(F.lit(as_of_month), k)))
    permits = held.select(F.explode(offsets).alias("_m")).select(
        F.lit("permits").alias("source"), F.date_format("_m", "yyyy-MM").alias("period"))
    target = as_of.year - 1 if as_of.month >= annual_release_month else as_of.year - 2
    years = F.regexp_extract_all(F.regexp_extract("path", r"([^/]*)$", 1), F.lit(r"(\d{4})"), 1)
    held_year = (visible.filter((F.col("source") == "income") & F.col("path").endswith(".csv"))
                 .select(F.explode(years).alias("_y"))
                 .agg(F.max(F.col("_y").cast("int")).alias("_held")))
    income = held_year.filter(F.col("_held").isNull() | (F.col("_held") < target)).select(
        F.lit("income").alias("source"), F.lit(str(target)).alias("period"))
    return permits.unionByName(income)
