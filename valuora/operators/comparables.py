"""Valuing listings from the nearest similar homes that were sold.

Sales are found through a grid whose cells are at least as wide as the search
radius, so a listing only meets the sales of its own cell and the eight around
it, and only those in nearby size classes. The search starts close to each listing
and doubles its radius for listings that still lack sales, so where sales are
dense, a listing is not paired with all of them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuora.functions.stats import finite
from valuora.session import materialize

EARTH_RADIUS_KM = 6371.0
KEY = ["source_path", "line_no"]
#: The search starts with a radius that holds about this many times the wanted sales, of any size.
SALES_IN_REACH = 8
MOST_HALVINGS = 10


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _usable(df: DataFrame) -> DataFrame:
    placed = [finite(F.col(c)) & (F.col(c) != 0) for c in ("latitude", "longitude")]
    return df.where((F.col("sqft") > 0) & F.col("beds").isNotNull() & placed[0] & placed[1])


def _nearest_within(listings: DataFrame, sold: DataFrame, radius_km: float, size_share: float,
                    beds_apart: int, most: int) -> DataFrame:
    """Up to ``most`` nearest comparable sales per listing, ranked, with their number ``found``."""
    height = 1.01 * math.degrees(radius_km / EARTH_RADIUS_KM)
    step = math.log(1 + size_share)
    band = lambda lat: F.floor(lat / height)
    size_class = lambda sqft: F.floor(F.log(sqft) / step)

    def columns_in(row: Column) -> Column:
        """Cells around the globe in a band of latitude; a single one next to the poles."""
        widest = F.greatest(F.abs(row - 1), F.abs(row + 2)) * height
        return F.when(widest >= 89, 1).otherwise(
            F.greatest(F.floor(F.cos(F.radians(widest)) * 360 / height), F.lit(1)))

    column = lambda lon, row: F.floor(F.pmod(lon, F.lit(360.0)) * columns_in(row) / 360)
    placed = sold.withColumns({"row": band(F.col("sale_latitude")), "size": size_class(F.col("sale_sqft"))}
                              ).withColumn("column", column(F.col("sale_longitude"), F.col("row")))
    around = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    wanted = (
        listings
        .withColumn("row", F.explode(F.transform(around, lambda k: band(F.col("latitude")) + k)))
        .withColumn("column", F.explode(F.array_distinct(F.transform(around, lambda k: F.pmod(
            column(F.col("longitude"), F.col("row")) + k, columns_in(F.col("row")))))))
        .withColumn("size", F.explode(F.sequence(
            size_class(F.col("sqft") * (1 - size_share) * 0.999),
            size_class(F.col("sqft") * (1 + size_share) * 1.001)))))
    near = (
        wanted.join(placed, ["row", "column", "size"])
        .where((F.abs(F.col("sale_sqft") - F.col("sqft")) <= size_share * F.col("sqft"))
               & (F.abs(F.col("sale_beds") - F.col("beds")) <= beds_apart))
        .withColumn("distance_km", distance_km(F.col("latitude"), F.col("longitude"),
                                               F.col("sale_latitude"), F.col("sale_longitude")))
        .where(F.col("distance_km") <= radius_km)
        .select(*KEY, "sqft", "sale_source_path", "sale_line_no", "sale_price", "sale_sqft", "distance_km"))
    nearest = Window.partitionBy(*KEY).orderBy("distance_km", "sale_source_path", "sale_line_no")
    return (near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most)
            .withColumn("found", F.count("*").over(Window.partitionBy(*KEY))))


def _halvings(sold: DataFrame, radius_km: float, enough: int) -> int:
    """How often to halve the radius until a sale shares a cell of that width with ``enough`` others or fewer."""
    width = F.lit(math.degrees(radius_km / EARTH_RADIUS_KM)) / F.pow(F.lit(2.0), F.col("k"))
    shared = (sold.select(F.explode(F.sequence(F.lit(0), F.lit(MOST_HALVINGS))).alias("k"), "sale_latitude", "sale_longitude")
              .groupBy("k", F.floor(F.col("sale_latitude") / width), F.floor(F.col("sale_longitude") / width)).count()
              .groupBy("k").agg((F.sum(F.col("count") * F.col("count").cast("double")) / F.sum("count")).alias("mean")))
    return shared.where(F.col("mean") <= enough).agg(F.coalesce(F.min("k"), F.lit(MOST_HALVINGS))).first()[0]


def comparable_sales(listings: DataFrame, sales: DataFrame, radius_km: float = 10.0,
                     size_share: float = 0.2, beds_apart: int = 1, most: int = 5) -> DataFrame:
    """The nearest comparable sales of each listing, and the value they suggest.

    Rows without a size, beds or usable coordinates take no part.
    """
    # Of equal homes at one place, only the first ``most`` can be among the nearest of any listing.
    alike = Window.partitionBy("latitude", "longitude", "sqft", "beds").orderBy(*KEY)
    sold = materialize(
        _usable(sales).withColumn("_nth", F.row_number().over(alike)).where(F.col("_nth") <= most)
        .select(*(F.col(c).alias(f"sale_{c}") for c in (*KEY, "price", "sqft", "beds", "latitude", "longitude"))),
        "comparable-sold")
    left = materialize(_usable(listings).select(*KEY, "sqft", "beds", "latitude", "longitude"), "comparable-listings")
    halvings = _halvings(sold, radius_km, SALES_IN_REACH * most)
    parts = []
    for k in range(halvings, -1, -1):
        found = _nearest_within(left, sold, radius_km / 2 ** k, size_share, beds_apart, most)
        if k:
            found = materialize(found.where(F.col("found") == most), "comparable-found")
            done = found.where(F.col("rank") == 1).select(*(F.col(c).alias(f"done_{c}") for c in KEY))
            left = materialize(left.join(done, [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in KEY], "left_anti"),
                               "comparable-listings")
        parts.append(found)
    shown = reduce(DataFrame.unionByName, parts)
    per_sqft = F.percentile(F.col("sale_price") / F.col("sale_sqft"), F.lit(0.5))
    return shown.select(
        *KEY, "rank", "sale_source_path", "sale_line_no", "sale_price", "distance_km",
        (F.col("sqft") * per_sqft.over(Window.partitionBy(*KEY))).alias("comp_value"))
