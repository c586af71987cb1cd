"""The best deals for each of many buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuora.operators.scoring import MIN_VALUE_SCORE, TOP_N, best_first
from valuora.session import materialize

SEARCH = ["max_price", "min_beds", "min_sqft", "cities"]
#: Different limits of one kind up to which listings are reduced before searches meet them.
MOST_LIMITS = 200


def leading_listings(listings: DataFrame, searches: DataFrame, top_n: int) -> DataFrame:
    """The listings that can be among the first ``top_n`` of some search.

    Listings of one city that pass the same price, room and size limits are matches of
    the same searches, so only the first ``top_n`` of them can be picked. What is left
    depends on how many limits buyers use, not on how many homes are listed.
    """
    passed = {"max_price": lambda limit: limit >= F.col("price"), "min_beds": lambda limit: limit <= F.col("beds"),
              "min_sqft": lambda limit: limit <= F.col("sqft")}
    limits = searches.agg(*(F.collect_set(c).alias(f"_{c}") for c in passed))
    placed = listings.crossJoin(F.broadcast(limits)).withColumns(
        {f"_{c}": F.size(F.filter(f"_{c}", test)) for c, test in passed.items()})
    alike = Window.partitionBy("city", *(f"_{c}" for c in passed)).orderBy(F.desc("qualifies"), *best_first())
    return (placed.where(" and ".join(f"_{c} > 0" for c in passed))
            .withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= top_n)
            .drop("_place", *(f"_{c}" for c in passed)))


def buyer_alerts(scored: DataFrame, buyers: DataFrame, min_value_score: float = MIN_VALUE_SCORE,
                 top_n: int = TOP_N, most_limits: int = MOST_LIMITS) -> DataFrame:
    """Each buyer's first ``top_n`` matches among ``scored`` listings, best composite score first.

    ``buyers`` has one row per buyer: buyer, max_price, min_beds, min_sqft and cities. Limits are
    inclusive, and a missing value on either side is no match. Matches below ``min_value_score``
    are shown only to buyers who have no other. Buyers without a match don't appear.

    Buyers with the same search share its answer. With more than ``most_limits`` different
    limits of one kind, searches meet all listings of their cities; the result is the same.
    """
    listings = scored.select(
        "source_path", "line_no", "mls_id", "city", "price", "beds", "sqft", "value_score", "composite_score",
        F.coalesce(F.col("value_score") >= min_value_score, F.lit(False)).alias("qualifies"))
    searches = materialize(buyers.select(*SEARCH).distinct(), "searches")
    used = searches.agg(*(F.approx_count_distinct(c) for c in SEARCH[:3])).first()
    if max(used) <= most_limits:
        listings = leading_listings(listings, searches, top_n)
    matches = searches.withColumn("city", F.explode(F.array_distinct("cities"))).join(listings, "city").where(
        "price <= max_price and beds >= min_beds and sqft >= min_sqft")
    of_search = Window.partitionBy(*SEARCH)
    rank = F.row_number().over(of_search.orderBy(F.desc("qualifies"), *best_first()))
    picked = (matches.withColumn("rank", rank).where(F.col("rank") <= top_n)
              .withColumn("_any", F.max("qualifies").over(of_search)).where("qualifies or not _any"))
    return buyers.select("buyer", *SEARCH).join(picked, SEARCH).select(
        "buyer", "rank", "source_path", "line_no", "mls_id", "city", "price", "value_score", "composite_score")
