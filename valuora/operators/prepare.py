"""The prepared listing table: engineered features and regional enrichment.

The regional dimensions (city index features, county permit features, ZIP
income) have one row per region, so each enrichment is a left join that
never adds rows. They are joined as plain equi-joins: the planner broadcasts
a dimension when its measured size is under the broadcast threshold and
falls back to a shuffle join beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuora.functions.stats import exact_percentiles

AS_OF = dt.date(2027, 1, 1)
EXCLUDED_CITIES = ("Saltbrush",)
PRICE_FLOOR = 50_000.0
PRICE_CEILING = 5_000_000.0
TRIM_LOW, TRIM_HIGH = 0.01, 0.99

ZHVI_FEATURES = ["zhvi_current", "zhvi_yoy_pct", "zhvi_3yr_cagr", "zhvi_5yr_cagr", "zhvi_momentum"]
PERMIT_FEATURES = ["permits_last12m", "permits_yoy_growth", "permits_3yr_cagr",
                   "permits_10yr_cagr", "permits_long_trend"]
LISTING_FEATURES = ["feat_home_age", "feat_days_since_sale", "feat_sqft_per_bed",
                    "feat_lot_to_sqft_ratio", "feat_has_hoa", "feat_long_on_market",
                    "feat_median_income"]
ALL_FEATURES = (LISTING_FEATURES + [f"feat_{c}" for c in ZHVI_FEATURES]
                + [f"feat_{c}" for c in PERMIT_FEATURES])


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is NULL or zero."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def drop_excluded_cities(df: DataFrame, cities=EXCLUDED_CITIES) -> DataFrame:
    """Drop listed cities (exact text after trimming); a NULL city stays."""
    if not cities:
        return df
    return df.filter(F.col("city").isNull() | ~F.trim(F.col("city")).isin(list(cities)))


def listing_features(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Fill fee and market-time gaps with 0 and derive the per-listing features."""
    filled = df.withColumns({
        "hoa_monthly": F.coalesce(F.col("hoa_monthly"), F.lit(0.0)),
        "days_on_market": F.coalesce(F.col("days_on_market"), F.lit(0.0)),
    })
    days = F.datediff(F.lit(as_of), F.col("sold_date"))
    return filled.withColumns({
        "feat_home_age": F.lit(float(as_of.year)) - F.col("year_built"),
        "feat_days_since_sale": F.coalesce(F.greatest(days, F.lit(0)), F.lit(0)).cast("int"),
        "feat_sqft_per_bed": ratio(F.col("sqft"), F.col("beds")),
        "feat_lot_to_sqft_ratio": ratio(F.col("lot_sqft"), F.col("sqft")),
        "feat_has_hoa": (F.col("hoa_monthly") > 0).cast("int"),
        "feat_long_on_market": (F.col("days_on_market") > 60).cast("int"),
    })


def county_permit_dimension(city_counties: DataFrame, permits: DataFrame) -> DataFrame:
    """City key (lower case) to county permit features: two hops made one."""
    return (
        city_counties.select(F.col("city").alias("_city_key"), "county_fips")
        .join(permits, "county_fips", "inner")
        .select("_city_key", *[F.col(c).alias(f"feat_{c}") for c in PERMIT_FEATURES])
    )


def enrich(df: DataFrame, index_features: DataFrame, permit_dim: DataFrame,
           income: DataFrame) -> DataFrame:
    """Attach city index, county permit and ZIP income features; 0 when unmatched."""
    zhvi = index_features.select(
        F.col("city").alias("_zhvi_city"),
        *[F.col(c).alias(f"feat_{c}") for c in ZHVI_FEATURES])
    inc = income.select(F.col("zip_code").alias("_zip5"),
                        F.col("median_income").alias("feat_median_income"))
    joined = (
        df.withColumns({
            "_city_key": F.lower(F.trim(F.col("city"))),
            "_zip5": F.substring(F.col("zip_code"), 1, 5),
        })
        .join(zhvi, F.col("city") == F.col("_zhvi_city"), "left")
        .join(permit_dim, "_city_key", "left")
        .join(inc, "_zip5", "left")
    )
    fills = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in
             ["feat_median_income"] + [f"feat_{c}" for c in ZHVI_FEATURES]
             + [f"feat_{c}" for c in PERMIT_FEATURES if c != "permits_last12m"]}
    fills["feat_permits_last12m"] = F.coalesce(
        F.col("feat_permits_last12m"), F.lit(0)).cast("long")
    return joined.withColumns(fills).drop("_city_key", "_zip5", "_zhvi_city")


def price_bounds(df: DataFrame, floor: float = PRICE_FLOOR,
                 ceiling: float = PRICE_CEILING) -> DataFrame:
    """Price present and strictly between the floor and the ceiling."""
    return df.filter(F.col("price").isNotNull() & (F.col("price") > floor)
                     & (F.col("price") < ceiling))


def price_trim(df: DataFrame, low: float = TRIM_LOW, high: float = TRIM_HIGH,
               accuracy: int | None = None, keep_bounds: bool = False) -> DataFrame:
    """Keep p_low <= price <= p_high, percentiles interpolated over ``df``.

    With ``accuracy`` the bounds come from the ``percentile_approx`` sketch
    (rank error at most n / accuracy), which keeps memory bounded on very
    large inputs; the bounds are then prices present in the input.
    """
    bounds = exact_percentiles(df, "price", [low, high], ["lo", "hi"], accuracy=accuracy)
    kept = (
        df.crossJoin(F.broadcast(bounds))
        .filter(F.col("price").between(F.col("lo"), F.col("hi")))
    )
    return kept if keep_bounds else kept.drop("lo", "hi")


def prepare_untrimmed(snapshot: DataFrame, index_features: DataFrame, permits: DataFrame,
                      income: DataFrame, city_counties: DataFrame, as_of: dt.date = AS_OF,
                      exclude_cities=EXCLUDED_CITIES) -> DataFrame:
    """Steps before the outlier trim: exclusions, features, enrichment, price bounds."""
    columns = snapshot.columns
    staged = listing_features(drop_excluded_cities(snapshot, exclude_cities), as_of)
    enriched = enrich(staged, index_features,
                      county_permit_dimension(city_counties, permits), income)
    return price_bounds(enriched).select(*columns, *ALL_FEATURES)


def prepare_listings(snapshot: DataFrame, index_features: DataFrame, permits: DataFrame,
                     income: DataFrame, city_counties: DataFrame, as_of: dt.date = AS_OF,
                     exclude_cities=EXCLUDED_CITIES) -> DataFrame:
    """Snapshot rows with features and enrichment, after price checks, in order."""
    return price_trim(prepare_untrimmed(snapshot, index_features, permits, income,
                                        city_counties, as_of, exclude_cities))


def enrichment_coverage(prepared: DataFrame, index_features: DataFrame,
                        city_counties: DataFrame, permits: DataFrame,
                        income: DataFrame) -> DataFrame:
    """Rows matched by each enrichment, as (enrichment, matched, rows)."""
    zhvi_cities = index_features.select(F.col("city").alias("_c")).withColumn("_z", F.lit(True))
    county_keys = (county_permit_dimension(city_counties, permits)
                   .select("_city_key").withColumn("_p", F.lit(True)))
    zips = income.select(F.col("zip_code").alias("_zip5")).withColumn("_i", F.lit(True))
    flagged = (
        prepared.select("city", "zip_code")
        .withColumns({"_city_key": F.lower(F.trim("city")),
                      "_zip5": F.substring("zip_code", 1, 5)})
        .join(zhvi_cities, F.col("city") == F.col("_c"), "left")
        .join(county_keys, "_city_key", "left")
        .join(zips, "_zip5", "left")
    )
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_z").isNotNull()).alias("price_index"),
        F.count_if(F.col("_p").isNotNull()).alias("permits"),
        F.count_if(F.col("_i").isNotNull()).alias("income"),
    )
    return counts.unpivot("rows", ["price_index", "permits", "income"], "enrichment", "matched")
