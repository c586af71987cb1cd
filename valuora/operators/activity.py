"""How each city's market moves: listings and sales per month, prices per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuora.operators.listings import typed_lines
from valuora.session import materialize

#: Below this share of their spread, size and rooms vary too much alike to be told apart.
COLLINEAR = 1e-10


def listing_spans(exports: DataFrame) -> DataFrame:
    """mls_id, and the days on which each listing was first offered, sold and last on the market.

    A sale without a date counts from the first export that shows it. A listing that
    was only offered after its sale was never listed.
    """
    day, sold = F.to_date("exported_at"), F.col("sold")
    lines = typed_lines(exports).where("reason is null and mls_id is not null")
    per_listing = lines.groupBy("mls_id").agg(
        F.coalesce(F.min(F.when(sold, F.col("sold_date"))), F.min(F.when(sold, day))).alias("sale"),
        F.min(F.when(~sold, day)).alias("offered"), F.max(day).alias("seen"))
    return per_listing.select(
        "mls_id", "sale", F.when(F.col("sale").isNull() | (F.col("offered") <= F.col("sale")),
                                 F.col("offered")).alias("listed"),
        F.coalesce("sale", "seen").alias("ended"))


def market_activity(exports: DataFrame, snapshot: DataFrame) -> DataFrame:
    """New listings, sales, homes for sale, months of supply and days to sell per city and month.

    Listings are counted per pair of first and last month before those are spread over the
    months between, so the rows made grow with cities and months, not with listings.
    """
    spans = listing_spans(exports).join(
        snapshot.where("mls_id is not null").select("mls_id", "city"), "mls_id")
    first, last = F.trunc("listed", "month"), F.trunc("ended", "month")
    offered = (spans.where("listed is not null")
               .groupBy("city", first.alias("first"), last.alias("last")).agg(F.count("*").alias("n"))
               .select("city", "first", "n", F.explode(F.sequence(
                   "first", "last", F.expr("interval 1 month"))).alias("month"))
               .groupBy("city", "month").agg(
                   F.sum(F.when(F.col("month") == F.col("first"), F.col("n"))).alias("new_listings"),
                   F.sum("n").alias("for_sale")))
    sold = spans.where("sale is not null").groupBy("city", F.trunc("sale", "month").alias("month")).agg(
        F.count("*").alias("sales"),
        F.percentile(F.datediff("sale", "listed"), F.lit(0.5)).alias("median_days_to_sell"))
    both = offered.unionByName(sold, allowMissingColumns=True).groupBy("city", "month").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("new_listings", "sales", "for_sale")),
        F.max("median_days_to_sell").alias("median_days_to_sell"))
    return both.select(
        "city", "month", "new_listings", "sales", "for_sale",
        F.when(F.col("sales") > 0, F.col("for_sale") / F.col("sales")).alias("months_of_supply"),
        "median_days_to_sell")


def city_price_index(prepared: DataFrame, published: DataFrame) -> DataFrame:
    """Home prices per city and quarter at equal size and rooms, 100 in the city's first quarter.

    ``ln(price)`` is fitted by ``ln(sqft)``, ``beds`` and an effect per city and quarter. The
    two slopes depend only on how homes differ within a city and quarter, so sums per city and
    quarter give the whole fit. ``published`` (city, date, value) is shown beside it, on the
    same base, where it has both quarters' last days.
    """
    price, size, beds = F.log("price"), F.log("sqft"), F.col("beds")
    sales = prepared.where("sold and sqft > 0 and beds is not null and city is not null "
                           "and sold_date is not null")
    n = F.count("*")
    cells = materialize(sales.groupBy("city", F.trunc("sold_date", "quarter").alias("quarter")).agg(
        n.alias("n_sales"), F.avg(price).alias("price"), F.avg(size).alias("size"), F.avg(beds).alias("beds"),
        (n * F.var_pop(size)).alias("ss"), (n * F.var_pop(beds)).alias("bb"),
        (n * F.covar_pop(size, beds)).alias("sb"), (n * F.covar_pop(size, price)).alias("sp"),
        (n * F.covar_pop(beds, price)).alias("bp")), "quarterly-sales")

    ss, bb, sb, sp, bp = (F.col(c) for c in ("ss", "bb", "sb", "sp", "bp"))
    free = ss * bb - sb * sb
    apart = free > COLLINEAR * ss * bb
    slopes = cells.agg(*(F.sum(c).alias(c) for c in ("ss", "bb", "sb", "sp", "bp"))).select(
        F.when(apart, (sp * bb - bp * sb) / free).when(ss > 0, sp / ss).otherwise(0.0).alias("per_size"),
        F.when(apart, (bp * ss - sp * sb) / free).when(ss > 0, 0.0).when(bb > 0, bp / bb).otherwise(0.0)
        .alias("per_bed"))
    effect = F.col("price") - F.col("per_size") * F.col("size") - F.col("per_bed") * F.col("beds")
    ends = published.select("city", F.trunc("date", "quarter").alias("quarter"), "value").where(
        F.col("date") == F.last_day(F.add_months(F.trunc("date", "quarter"), 2)))
    by_quarter = Window.partitionBy("city").orderBy("quarter")
    since_first = lambda c: F.first(c).over(by_quarter)
    return (cells.crossJoin(F.broadcast(slopes)).withColumn("effect", effect)
            .join(ends, ["city", "quarter"], "left").select(
                "city", "quarter", "n_sales",
                (100 * F.exp(F.col("effect") - since_first("effect"))).alias("index_value"),
                (100 * F.try_divide("value", since_first("value"))).alias("published_value")))
