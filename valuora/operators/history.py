"""How listings and deals change from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuora.functions import parse
from valuora.operators.listings import rejection_reason


def listing_history(exports: DataFrame) -> DataFrame:
    """Periods of unchanged status and price per listing.

    Lines are first reduced to one per listing and export time, so a listing's
    group is bounded by the number of exports, however often its lines repeat.
    A missing status or price takes the last known one.
    """
    lines = exports.where(rejection_reason(exports).isNull()).select(
        parse.upper_trim(F.col("mls_id")).alias("mls_id"), "exported_at", "source_path", "line_no",
        F.lower(F.trim("status")).alias("status"), parse.money(F.col("price")).alias("price"),
    ).where("mls_id is not null")
    states = lines.groupBy("mls_id", "exported_at").agg(
        F.min(F.struct("source_path", "line_no", "status", "price")).alias("line"))
    by_time = Window.partitionBy("mls_id").orderBy("exported_at")
    known = states.select(
        "mls_id", "exported_at",
        *(F.last(f"line.{c}", ignorenulls=True).over(by_time).alias(c) for c in ("status", "price")))
    same = (F.lag("exported_at").over(by_time).isNotNull()
            & F.col("status").eqNullSafe(F.lag("status").over(by_time))
            & F.col("price").eqNullSafe(F.lag("price").over(by_time)))
    periods = (known.withColumn("starts", (~same).cast("int"))
               .withColumn("period", F.sum("starts").over(by_time))
               .groupBy("mls_id", "period").agg(
                   F.min("exported_at").alias("valid_from"), F.min("status").alias("status"),
                   F.min("price").alias("price"), F.count("*").alias("n_exports")))
    in_order = Window.partitionBy("mls_id").orderBy("period")
    return periods.select(
        "mls_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "status",
        "price", (F.col("price") - F.lag("price").over(in_order)).alias("price_change"), "n_exports")


def deal_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Deals that are new, gone or kept between two runs of the top deals.

    Listings match by id; those without one match by source path and line.
    """
    def keyed(deals: DataFrame, run: str) -> DataFrame:
        place = F.when(F.col("mls_id").isNull(), F.struct("source_path", "line_no"))
        return deals.select(
            F.struct("mls_id", place.alias("place")).alias("listing"),
            *(F.col(c).alias(f"{c}_{run}") for c in ("source_path", "line_no", "rank", "price")))

    old, new = keyed(before, "before"), keyed(now, "now").withColumnRenamed("listing", "listing_now")
    in_both = F.col("listing").eqNullSafe(F.col("listing_now"))
    return old.join(new, in_both, "full").select(
        F.coalesce("source_path_now", "source_path_before").alias("source_path"),
        F.coalesce("line_no_now", "line_no_before").alias("line_no"),
        F.coalesce("listing_now.mls_id", "listing.mls_id").alias("mls_id"),
        F.when(F.col("rank_before").isNull(), "new").when(F.col("rank_now").isNull(), "gone")
        .otherwise("kept").alias("change"),
        "rank_before", "rank_now", "price_before", "price_now")
