"""Market statistics over prepared listings.

Every report is a grouped aggregate (overall rows via a global aggregate,
per-city rows via ``groupBy``), so partial aggregation runs in each task
before a shuffle keyed by city. Quantiles are interpolated and skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.functions.stats import quantile, summary

PROFILE_COLUMNS = ("price", "beds", "baths", "sqft", "lot_sqft", "year_built",
                   "days_on_market", "hoa_monthly")
MISSING_COLUMNS = ("price", "beds", "baths", "sqft", "lot_sqft", "year_built",
                   "days_on_market", "hoa_monthly", "latitude", "longitude")
CORRELATION_COLUMNS = ("beds", "baths", "sqft", "lot_sqft", "year_built", "days_on_market",
                       "hoa_monthly", "feat_home_age", "feat_sqft_per_bed")


def price_per_sqft() -> Column:
    return F.when(F.col("sqft") > 0, F.col("price") / F.col("sqft"))


def _profile(rows: DataFrame, col: str, group: str) -> DataFrame:
    c = F.col(col).cast("double")
    return summary(rows, [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                          F.min(c).alias("min"), F.max(c).alias("max")],
                   {"q1": (c, 0.25), "median": (c, 0.5), "q3": (c, 0.75)}, [group])


def column_profile(prepared: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """describe()-style statistics per numeric column, plus price per city."""
    long = prepared.select("city", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns])).alias("_kv")).select("city", "_kv.column_name", "_kv.v")
    overall = _profile(long, "v", "column_name").withColumn("city", F.lit(None).cast("string"))
    by_city = _profile(prepared.filter(F.col("city").isNotNull()), "price", "city").withColumn(
        "column_name", F.lit("price"))
    cols = ["column_name", "city", "count", "mean", "stddev", "min", "q1", "median", "q3", "max"]
    return overall.select(*cols).unionByName(by_city.select(*cols))


def missing_rates(snapshot: DataFrame, columns=MISSING_COLUMNS) -> DataFrame:
    """Percent of NULLs per listing column."""
    n = F.count(F.lit(1))
    agg = snapshot.agg(*[(100.0 * F.count_if(F.col(c).isNull()) / n).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "pct_null")


def market_overview(prepared: DataFrame) -> DataFrame:
    """Counts and medians overall and per city."""
    base = prepared.withColumn("_ppsf", price_per_sqft())

    medians = {"median_price": ("price", 0.5), "median_price_per_sqft": ("_ppsf", 0.5),
               "median_sqft": ("sqft", 0.5), "median_days_on_market": ("days_on_market", 0.5)}
    rooms = {f"median_{c}": (c, 0.5) for c in ("beds", "baths", "year_built")}
    count = [F.count(F.lit(1)).alias("n")]
    overall = summary(base, count, medians).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("city"), "n", *medians,
        *(F.lit(None).cast("double").alias(c) for c in rooms))
    by_city = summary(base.filter(F.col("city").isNotNull()), count, medians | rooms, ["city"]).select(
        F.lit("city").alias("level"), "city", "n", *medians, *rooms)
    return overall.unionByName(by_city)


def price_per_sqft_by_city(prepared: DataFrame) -> DataFrame:
    """Cities ranked by median price per square foot."""
    rated = prepared.filter(F.col("city").isNotNull()).withColumn("_ppsf", price_per_sqft()).filter(
        F.col("_ppsf").isNotNull())
    per_city = summary(rated, [F.avg("_ppsf").alias("mean_ppsf"), F.count(F.lit(1)).alias("n")],
                       {"median_ppsf": ("_ppsf", 0.5)}, ["city"])
    # One row per city: the window ranks a small, already aggregated table.
    order = Window.orderBy(F.desc("median_ppsf"), F.asc("city"))
    return per_city.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "city", "median_ppsf", "mean_ppsf", "n")


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width counts from min to max; the maximum falls in the last bin.

    An inner edge value goes to the upper bin. All bins are listed, empty
    ones with count 0; equal values all fall in bin 1.
    """
    vals = df.filter(F.col(col).isNotNull())
    rng = vals.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.floor((F.col(col) - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(raw, F.lit(bins))).cast("int")
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("_count"))
    all_bins = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
        .alias("hi"),
        F.coalesce("_count", F.lit(0)).cast("long").alias("count"))


def price_correlations(prepared: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of price with each attribute over pairwise-complete rows.

    NULL with fewer than two pairs or a constant side (computed from
    co-moments, so a constant column never divides by zero).
    """
    y = F.col("price")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xp, yp = F.when(both, x), F.when(both, y)
        aggs += [F.count_if(both).alias(f"{c}__n"), F.covar_pop(xp, yp).alias(f"{c}__sxy"),
                 F.var_pop(xp).alias(f"{c}__sxx"), F.var_pop(yp).alias(f"{c}__syy")]
    m = prepared.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.when((F.col(f"{c}__n") >= 2) & (F.col(f"{c}__sxx") > 0)
                            & (F.col(f"{c}__syy") > 0),
                            F.col(f"{c}__sxy") / F.sqrt(F.col(f"{c}__sxx") * F.col(f"{c}__syy")))
                     .alias("correlation"),
                     F.col(f"{c}__n").cast("long").alias("n")) for c in columns]
    return m.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sqft_trend(prepared: DataFrame) -> DataFrame:
    """Least-squares line of price on size, overall and per city."""
    rows = prepared.filter(F.col("price").isNotNull() & F.col("sqft").isNotNull())

    def aggs() -> list[Column]:
        n = F.count(F.lit(1))
        sxx = F.var_pop("sqft")
        slope = F.covar_pop("sqft", "price") / sxx
        ok = (n >= 2) & (sxx > 0)
        return [F.when(ok, slope).alias("slope"),
                F.when(ok, F.avg("price") - slope * F.avg("sqft")).alias("intercept"),
                n.alias("n")]

    overall = rows.agg(*aggs()).select(F.lit("overall").alias("level"),
                                       F.lit(None).cast("string").alias("city"), "*")
    by_city = (rows.filter(F.col("city").isNotNull()).groupBy("city").agg(*aggs())
               .select(F.lit("city").alias("level"), "*"))
    return overall.unionByName(by_city)


def price_by_vintage(prepared: DataFrame, start: int = 1980, end: int = 2025,
                     step: int = 5) -> DataFrame:
    """Median price in right-closed construction-year bins (start, end]."""
    y = F.col("year_built")
    lo = F.lit(start) + (F.ceil((y - start) / step) - 1) * step
    rows = prepared.filter((y > start) & (y <= end)).withColumn("lo", lo.cast("int"))
    return rows.groupBy("lo").agg(F.count(F.lit(1)).alias("n"),
                                  quantile("price", 0.5).alias("median_price")).select(
        "lo", (F.col("lo") + step).cast("int").alias("hi"), "n", "median_price")


def geo_points(prepared: DataFrame) -> DataFrame:
    """Mappable listings with the mean position of all of them."""
    kept = prepared.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & F.col("price").isNotNull())
    centre = kept.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))
    return kept.crossJoin(F.broadcast(centre)).select(
        "source_path", "line_no", "latitude", "longitude", "price", "center_lat", "center_lon")


def city_market_report(prepared: DataFrame) -> DataFrame:
    """Per-city listing statistics beside the city's index and permit signals."""
    return (prepared.filter(F.col("city").isNotNull()).withColumn("_ppsf", price_per_sqft())
            .groupBy("city").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(~F.col("sold")).alias("n_active"),
                quantile("price", 0.5).alias("median_price"),
                quantile("_ppsf", 0.5).alias("median_price_per_sqft"),
                F.max("feat_zhvi_yoy_pct").alias("zhvi_yoy_pct"),
                F.max("feat_permits_last12m").alias("permits_last12m"))
            .select("city", "n", F.col("n_active").cast("long"), "median_price",
                    "median_price_per_sqft", "zhvi_yoy_pct",
                    F.col("permits_last12m").cast("long")))


def histograms(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of several measures, overall and per city.

    ``values`` has measure, city and value; ``bins`` the number of bins of each
    measure. Bins span a measure's whole range and are the same for all cities.
    Nulls are skipped. If all values are equal, the first bin alone exists.
    """
    values = values.where(F.col("value").isNotNull())
    number = F.create_map(*(F.lit(x) for pair in bins.items() for x in pair))[F.col("measure")]
    ranges = values.groupBy("measure").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    ranges = ranges.select("*", F.when(F.col("least") == F.col("most"), 1).otherwise(number).alias("bins"),
                           ((F.col("most") - F.col("least")) / number).alias("width"))
    place = F.when(F.col("width") == 0, 1).otherwise(F.least(
        F.floor(F.try_divide(F.col("value") - F.col("least"), F.col("width"))) + 1, "bins")).cast("int")
    cities = (values.join(F.broadcast(ranges), "measure")
              .groupBy("measure", "least", "most", "bins", "width", "city", place.alias("bin"))
              .agg(F.count("*").alias("n")))
    levels = cities.where("city is not null").withColumn("level", F.lit("city")).unionByName(
        cities.groupBy("measure", "least", "most", "bins", "width", "bin").agg(F.sum("n").alias("n"))
        .select("*", F.lit("overall").alias("level"), F.lit(None).cast("string").alias("city")))
    filled = levels.groupBy("measure", "level", "city", "least", "most", "bins", "width").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    count = F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0))
    return filled.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("bins")))).select(
        "measure", "level", "city", "bin",
        (F.col("least") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        F.when(F.col("bin") == F.col("bins"), F.col("most"))
        .otherwise(F.col("least") + F.col("bin") * F.col("width")).alias("hi"),
        count.alias("count"),
        F.try_divide(count, F.col("total") * F.col("width")).alias("density"))
