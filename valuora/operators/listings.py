"""Listing export lines: typing, quarantine and deduplication.

Input is the ``listing_exports`` table: one row per line of a landed export
file, every listing field still raw text, plus the file's header line. Two
header layouts exist (old ``MLS#``-first, new ``SALE TYPE``-first), and the
same listing appears in many files. These operators turn the lines into the
listing snapshot every later job reads.

Deduplication is a hash aggregate keyed by listing id whose value is the
minimum of an ordering struct. Partial aggregation runs before the shuffle,
so one listing id holding a third of all lines costs one map-side combine per
task rather than one huge sort group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuora.functions import parse
from valuora.functions.cities import canonical_city, city_from_path, city_slug

HOME_STATE = "ID"
DISCLAIMER_PREFIX = "In accordance"

# Columns of the listing snapshot, in order.
SNAPSHOT_COLUMNS = [
    "mls_id", "city", "sold", "sold_date", "price", "beds", "baths", "sqft",
    "lot_sqft", "year_built", "days_on_market", "hoa_monthly", "zip_code",
    "latitude", "longitude", "url", "description", "exported_at",
    "source_path", "line_no",
]


def is_disclaimer(sale_type: Column) -> Column:
    return F.coalesce(sale_type.startswith(DISCLAIMER_PREFIX), F.lit(False))


def rejection_reason(exports: DataFrame, home_state: str = HOME_STATE) -> Column:
    """Why the snapshot rejects a line (first rule that applies), else NULL."""
    state = F.upper(F.trim(F.col("state")))
    return (
        F.when(is_disclaimer(F.col("sale_type")), F.lit("disclaimer"))
        .when(F.col("overflow").isNotNull(), F.lit("overflow"))
        .when(state.isNotNull() & (state != F.lit(home_state)), F.lit("out_of_state"))
    )


def header_has(column_name: str) -> Column:
    """Whether the line's header holds a column of exactly this name."""
    return F.concat(F.lit(","), F.col("header"), F.lit(",")).contains(f",{column_name},")


def sold_flag() -> Column:
    """The sold cell when the header has one, else the file name."""
    from_cell = F.coalesce(F.lower(F.col("sold")).isin("true", "1"), F.lit(False))
    from_name = F.lower(parse.file_name(F.col("source_path"))).contains("sold")
    return F.when(header_has("sold"), from_cell).otherwise(from_name)


def typed_lines(
    exports: DataFrame,
    manual_folder: str = "manual",
    home_state: str = HOME_STATE,
) -> DataFrame:
    """One typed row per export line (repeats kept), with its rejection reason."""
    city_cell = F.col("city")
    city = canonical_city(
        F.coalesce(city_cell, city_from_path(F.col("source_path"), manual_folder)))
    return exports.select(
        parse.upper_trim(F.col("mls_id")).alias("mls_id"),
        city.alias("city"),
        sold_flag().alias("sold"),
        parse.date_any(F.col("sold_date")).alias("sold_date"),
        parse.money(F.col("price")).alias("price"),
        parse.to_double(F.col("beds")).alias("beds"),
        parse.to_double(F.col("baths")).alias("baths"),
        parse.area(F.col("sqft")).alias("sqft"),
        parse.area(F.col("lot_size")).alias("lot_sqft"),
        parse.to_double(F.col("year_built")).alias("year_built"),
        parse.to_double(F.col("days_on_market")).alias("days_on_market"),
        parse.to_double(F.col("hoa_month")).alias("hoa_monthly"),
        F.col("zip_code"),
        parse.to_double(F.col("latitude")).alias("latitude"),
        parse.to_double(F.col("longitude")).alias("longitude"),
        F.col("url"),
        F.col("remarks").alias("description"),
        F.col("exported_at"),
        F.col("source_path"),
        F.col("line_no"),
        F.col("landed_at"),
        rejection_reason(exports, home_state).alias("reason"),
    )


def null_count(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def listing_key() -> Column:
    """What names a listing: its id, or the place of its line where it has none."""
    return F.coalesce(
        F.col("mls_id"),
        F.concat(F.lit("\u0000"), F.col("source_path"), F.lit("\u0000"),
                 F.col("line_no").cast("string")),
    )


def deduplicate_snapshot_rows(rows: DataFrame) -> DataFrame:
    """One row per listing id among typed rows; id-less rows once per line.

    The most complete row wins (fewest NULLs among the snapshot columns),
    then the latest export, then the smallest (source_path, line_no). The
    winner is the minimum of an ordering struct, a commutative and
    associative reduction: previous snapshot rows merged with new lines give
    the same result as all lines at once.
    """
    best = F.min(F.struct(
        null_count(SNAPSHOT_COLUMNS).alias("n_nulls"),
        (-F.unix_micros(F.col("exported_at").cast("timestamp"))).alias("newest_first"),
        F.col("source_path").alias("path_key"),
        F.col("line_no").alias("line_key"),
        F.struct(*SNAPSHOT_COLUMNS).alias("row"),
    ))
    return rows.groupBy(listing_key().alias("_key")).agg(best.alias("_best")).select("_best.row.*")


def listing_snapshot(exports: DataFrame, manual_folder: str = "manual") -> DataFrame:
    """One typed row per listing id; lines without an id are kept once each."""
    lines = typed_lines(exports, manual_folder).filter(F.col("reason").isNull())
    return deduplicate_snapshot_rows(lines.select(*SNAPSHOT_COLUMNS))


def quarantined_lines(exports: DataFrame) -> DataFrame:
    """Lines the snapshot rejects, each repeat kept, with the first reason."""
    return (
        exports.select(
            "source_path", "line_no", "mls_id",
            rejection_reason(exports).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def city_name_audit(exports: DataFrame) -> DataFrame:
    """How each raw city spelling maps to its canonical name, with line counts."""
    per_raw = (
        exports.filter(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("raw_city"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("canonical_city", canonical_city(F.col("raw_city")))
    )
    per_canonical = per_raw.groupBy("canonical_city").agg(
        F.count(F.lit(1)).alias("n_raw_for_canonical"))
    return per_raw.join(per_canonical, "canonical_city").select(
        "raw_city", "canonical_city", "n_lines", "n_raw_for_canonical")


def dedup_by_address(exports: DataFrame) -> DataFrame:
    """Id-less lines deduplicated by (place, price, beds); earliest line wins."""
    no_id = exports.filter(
        ~is_disclaimer(F.col("sale_type"))
        & F.coalesce(F.trim(F.col("mls_id")) == "", F.lit(True))
    )
    keyed = no_id.select(
        F.coalesce(F.trim(F.col("address")), F.trim(F.col("location"))).alias("place"),
        parse.money(F.col("price")).alias("price"),
        parse.to_double(F.col("beds")).alias("beds"),
        "exported_at", "source_path", "line_no",
    )
    return (
        keyed.groupBy("place", "price", "beds")
        .agg(
            F.min(F.struct("exported_at", "source_path", "line_no")).alias("_first"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select("place", "price", "beds", "_first.source_path", "_first.line_no", "n_lines")
    )


def current_inventory(exports: DataFrame, manual_folder: str = "manual") -> DataFrame:
    """Lines of the newest export file per file name (city and status).

    Export folders overwrite a city's file on every fetch, so a listing missing
    from the newest file has been withdrawn. Manual drops are not part of it.
    """
    regular = exports.filter(
        ~F.col("source_path").rlike(rf"(?:^|/){manual_folder}/")
    ).withColumn("_file", parse.file_name(F.col("source_path")))
    newest = (
        regular.groupBy("_file")
        .agg(F.max(F.struct("exported_at", "landed_at", "source_path")).alias("_n"))
        .select(F.col("_n.source_path").alias("source_path"))
    )
    kept = regular.join(newest, "source_path", "left_semi").filter(
        ~is_disclaimer(F.col("sale_type")))
    return (
        kept.select(
            "source_path", "line_no",
            parse.upper_trim(F.col("mls_id")).alias("mls_id"),
            F.col("_file").endswith("_sold.csv").alias("sold"),
            "exported_at",
        )
        .dropDuplicates(["source_path", "line_no"])
    )


def inventory_by_month(exports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listings and exact lines per (city, export month).

    Distinct ids are counted with mergeable HLL sketches (relative standard
    error about 0.8% at ``lg_config_k=14``); a sketch holding few ids keeps
    them as an exact list, so small counts come out exact.
    """
    typed = exports.select(
        parse.upper_trim(F.col("mls_id")).alias("id"),
        canonical_city(F.coalesce(F.col("city"), city_from_path(F.col("source_path")))).alias("city"),
        F.trunc(F.col("exported_at"), "month").cast("date").alias("month"),
        is_disclaimer(F.col("sale_type")).alias("_disc"),
    ).filter(F.col("id").isNotNull() & ~F.col("_disc"))
    return typed.groupBy("city", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id"), lg_config_k)).alias("n_listings"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def with_city_slug(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("city_slug", city_slug(F.col("city")))
