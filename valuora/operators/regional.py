"""Regional market signals: building permits, home value index, income, rates.

These inputs are small dimension tables (counties, cities, ZIPs, weeks), so
every result here has one row per region and is safe to broadcast into the
listing-sized joins. Time-series lags are computed against the table-wide
latest period, found with one global aggregate and attached as a one-row
broadcast, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.functions import parse

TARGET_STATE_FIPS = "16"
TARGET_STATE = "ID"
TARGET_STATE_NAME = "Idaho"
INDEX_LAGS = (0, 3, 6, 12, 36, 60)
DEFAULT_RATE_PCT = 6.5


def pad_code(code: Column, width: int) -> Column:
    """Left-pad a short numeric code with zeros; longer codes are kept."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def permit_monthly_series(permit_lines: DataFrame,
                          state_fips: str = TARGET_STATE_FIPS) -> DataFrame:
    """Typed (county, month, one-unit permits) rows from monthly permit files.

    Year-to-date files (``co*y.txt``) are ignored. Header, blank, short and
    bad-date lines fail the field filters and drop out.
    """
    f = F.split(F.col("line"), ",")
    month = F.try_to_date(F.concat(f[0], F.lit("01")), "yyyyMMdd")
    return (
        permit_lines.filter(F.col("file_name").rlike(r"^co.*c\.txt$"))
        .select(
            "file_name", "line_no",
            F.size(f).alias("_n"),
            f[0].alias("_date"),
            pad_code(f[1], 2).alias("_state"),
            pad_code(f[2], 3).alias("county_fips"),
            F.trim(f[5]).alias("county_name"),
            month.alias("month"),
            F.coalesce(parse.to_long(f[6]), F.lit(0)).alias("permits_1unit"),
        )
        .filter(
            (F.col("_n") >= 9)
            & F.col("_date").rlike(r"^[0-9]{6}$")
            & F.col("month").isNotNull()
            & (F.col("_state") == state_fips)
        )
        .select("file_name", "line_no", "county_fips", "county_name", "month",
                F.col("permits_1unit").cast("long").alias("permits_1unit"))
    )


def permit_recent_growth(monthly: DataFrame) -> DataFrame:
    """Per county: last-12-month permits, year-on-year growth, 3-year rate.

    Lags are whole months before the latest month of the whole series.
    """
    latest = monthly.agg(F.max("month").alias("_latest"))
    lag = F.months_between(F.col("_latest"), F.col("month")).cast("int")

    def window_sum(lo: int, hi: int) -> Column:
        return F.sum(F.when(lag.between(lo, hi), F.col("permits_1unit")).otherwise(0))

    sums = (
        monthly.crossJoin(F.broadcast(latest))
        .groupBy("county_fips")
        .agg(window_sum(0, 11).alias("a"), window_sum(12, 23).alias("b"),
             window_sum(0, 35).alias("c"), window_sum(36, 47).alias("d"))
    )
    return sums.select(
        "county_fips",
        F.col("a").cast("long").alias("permits_last12m"),
        F.round((F.col("a") - F.col("b")) / F.greatest(F.col("b"), F.lit(1)), 4)
        .alias("permits_yoy_growth"),
        F.round(
            F.pow((F.col("c") / 36.0) / F.greatest(F.col("d") / 12.0, F.lit(1.0)), 1.0 / 3.0) - 1,
            4,
        ).alias("permits_3yr_cagr"),
    )


def permit_long_trend(annual: DataFrame, state: str = TARGET_STATE,
                      base_year: int = 2012, long_base_year: int = 2000,
                      end_year: int = 2022) -> DataFrame:
    """Per county: 10-year and long-run compound growth of annual permits.

    Missing or sub-1 counts count as 1, so a county with no permits does not
    divide by zero.
    """
    def count(year: int) -> Column:
        c = F.col(f"single_family_permits_{year}").cast("double")
        return F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(1.0))

    rows = annual.filter(F.col("stusab") == state).select(
        pad_code(F.col("county"), 3).alias("county_fips"),
        count(base_year).alias("p_base"),
        count(long_base_year).alias("p_long"),
        count(end_year).alias("p_end"),
    )
    span, long_span = end_year - base_year, end_year - long_base_year
    return rows.groupBy("county_fips").agg(
        F.round(F.pow(F.first("p_end") / F.first("p_base"), 1.0 / span) - 1, 4)
        .alias("permits_10yr_cagr"),
        F.round(F.pow(F.first("p_end") / F.first("p_long"), 1.0 / long_span) - 1, 4)
        .alias("permits_long_trend"),
    )


def permit_features(monthly: DataFrame, annual_trend: DataFrame) -> DataFrame:
    """County permit features from both horizons; a missing side is 0.

    With no monthly data at all the result is empty.
    """
    recent = permit_recent_growth(monthly)
    has_monthly = monthly.agg(F.count(F.lit(1)).alias("_n")).filter("_n > 0").select()
    merged = recent.join(annual_trend, "county_fips", "full_outer").select(
        "county_fips",
        F.coalesce("permits_last12m", F.lit(0).cast("long")).alias("permits_last12m"),
        F.coalesce("permits_yoy_growth", F.lit(0.0)).alias("permits_yoy_growth"),
        F.coalesce("permits_3yr_cagr", F.lit(0.0)).alias("permits_3yr_cagr"),
        F.coalesce("permits_10yr_cagr", F.lit(0.0)).alias("permits_10yr_cagr"),
        F.coalesce("permits_long_trend", F.lit(0.0)).alias("permits_long_trend"),
    )
    return merged.crossJoin(F.broadcast(has_monthly))


def index_observations(index_wide: DataFrame, state: str = TARGET_STATE,
                       state_name: str = TARGET_STATE_NAME) -> DataFrame:
    """The wide monthly home value index as (city, date, value) rows.

    Rows of the target state: by code, or by name where the code is missing.
    """
    value_cols = [c for c in index_wide.columns if c.startswith("value_")]
    rows = index_wide.filter(
        (F.col("state") == state)
        | (F.col("state").isNull() & (F.col("state_name") == state_name))
    ).select(F.trim(F.col("region_name")).alias("city"), *value_cols)
    if not value_cols:
        return rows.select("city", F.lit(None).cast("date").alias("date"), F.lit(0.0).alias("value")).limit(0)
    long = rows.unpivot("city", value_cols, "_col", "value")
    return long.select(
        "city",
        F.try_to_date(F.regexp_extract("_col", r"^value_(.*)$", 1), "yyyy_MM_dd").alias("date"),
        F.col("value").try_cast("double").alias("value"),
    ).filter(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def index_long_series(index_wide: DataFrame, state: str = TARGET_STATE,
                      state_name: str = TARGET_STATE_NAME) -> DataFrame:
    """The index as (city, date, value) rows, repeated observations averaged."""
    return index_observations(index_wide, state, state_name).groupBy("city", "date").agg(
        F.avg("value").alias("value"))


def index_nearest_asof(series: DataFrame, lags=INDEX_LAGS) -> DataFrame:
    """Per (city, lag): the observation nearest to latest date minus lag months.

    Nearest is by days in either direction with no tolerance; a tie takes the
    later date. Each observation is paired with the handful of lag targets
    (a fixed-size generator, not a join), then reduced per (city, lag).
    """
    latest = series.agg(F.max("date").alias("_latest"))
    lag_arr = F.array(*[F.lit(k) for k in lags])
    paired = (
        series.crossJoin(F.broadcast(latest))
        .withColumn("lag_months", F.explode(lag_arr))
        .withColumn("target_date", F.add_months(F.col("_latest"), -F.col("lag_months")))
        .withColumn("_gap", F.datediff(F.col("date"), F.col("target_date")))
    )
    best = F.min(F.struct(
        F.abs(F.col("_gap")).alias("abs_gap"),
        (-F.col("_gap")).alias("later_first"),
        F.col("date").alias("obs_date"),
        F.col("value").alias("value"),
    ))
    return (
        paired.groupBy("city", "lag_months", "target_date")
        .agg(best.alias("_b"))
        .select("city", F.col("lag_months").cast("int").alias("lag_months"),
                "target_date", "_b.obs_date", "_b.value")
    )


def _rate(num: Column, den: Column, expr: Column) -> Column:
    ok = num.isNotNull() & den.isNotNull() & (num != 0) & (den != 0)
    return F.when(ok, F.round(expr, 4)).otherwise(F.lit(0.0))


def price_index_features(nearest: DataFrame) -> DataFrame:
    """Per city: current index level and appreciation rates from the lags."""
    pivoted = nearest.groupBy("city").agg(
        *[F.first(F.when(F.col("lag_months") == k, F.col("value")), ignorenulls=True)
          .alias(f"v{k}") for k in INDEX_LAGS]
    )
    v0, v3, v6, v12, v36, v60 = (F.col(f"v{k}") for k in INDEX_LAGS)
    momentum_ok = (v0.isNotNull() & v3.isNotNull() & v6.isNotNull()
                   & (v0 != 0) & (v3 != 0) & (v6 != 0))
    return pivoted.select(
        "city",
        F.coalesce(F.round(v0, 0), F.lit(0.0)).alias("zhvi_current"),
        _rate(v0, v12, v0 / v12 - 1).alias("zhvi_yoy_pct"),
        _rate(v0, v36, F.pow(v0 / v36, 1.0 / 3) - 1).alias("zhvi_3yr_cagr"),
        _rate(v0, v60, F.pow(v0 / v60, 1.0 / 5) - 1).alias("zhvi_5yr_cagr"),
        F.when(momentum_ok, F.round((v0 / v3 - 1) - (v3 / v6 - 1), 4))
        .otherwise(F.lit(0.0)).alias("zhvi_momentum"),
    )


def zip_income_table(zip_income: DataFrame) -> DataFrame:
    """The one-row wide income file as (zip_code, median_income) rows.

    Suppressed (``-``, ``N``, ``(X)``, ``**``) or unparsable estimates drop
    the ZIP; top-coded ``250,000+`` reads as 250000.
    """
    est_cols = [c for c in zip_income.columns if c.startswith("zcta5_") and c.endswith("_estimate")]
    long = zip_income.select(*[F.col(c).cast("string") for c in est_cols]).unpivot(
        [], est_cols, "_col", "_raw")
    return long.select(
        F.regexp_extract("_col", r"^zcta5_(\d{5})_estimate$", 1).alias("zip_code"),
        parse.to_double(F.regexp_replace("_raw", r"[,+]", "")).alias("median_income"),
    ).filter((F.col("zip_code") != "") & F.col("median_income").isNotNull())


def latest_mortgage_rate(rates: DataFrame, default_pct: float = DEFAULT_RATE_PCT) -> DataFrame:
    """One row: the rate at the latest parsable date (averaged), else the default."""
    parsed = rates.select(
        "observation_date", parse.to_double(F.col("mortgage30us")).alias("rate")
    ).filter(F.col("rate").isNotNull() & F.col("observation_date").isNotNull())
    per_day = parsed.groupBy("observation_date").agg(F.avg("rate").alias("rate"))
    latest = per_day.agg(F.max_by("rate", "observation_date").alias("_r"),
                         F.max("observation_date").alias("as_of_date"))
    return latest.select(
        F.coalesce(F.col("_r"), F.lit(default_pct)).alias("rate_pct"),
        F.col("as_of_date").cast("date").alias("as_of_date"),
    )


def top_income_zips(income: DataFrame, top_n: int = 15) -> DataFrame:
    """The highest-income ZIPs and how many ZIPs remain below them."""
    total = income.agg(F.count(F.lit(1)).alias("_total"))
    top = income.orderBy(F.desc("median_income"), F.asc("zip_code")).limit(top_n)
    # The window runs over the already-limited top rows only.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.desc("median_income"), F.asc("zip_code"))
        ).cast("int"),
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", "zip_code", "median_income",
        F.greatest(F.col("_total") - F.lit(top_n), F.lit(0)).cast("long").alias("n_remaining"),
    )


def regional_summary(permits: DataFrame, index_features: DataFrame,
                     city_counties: DataFrame) -> DataFrame:
    """County permit metrics and city index metrics in one long table."""
    names = city_counties.groupBy("county_fips").agg(F.min("county_name").alias("_name"))
    permit_metrics = ["permits_last12m", "permits_yoy_growth", "permits_3yr_cagr",
                      "permits_10yr_cagr", "permits_long_trend"]
    county = (
        permits.select("county_fips", *[F.col(m).cast("double") for m in permit_metrics])
        .unpivot("county_fips", permit_metrics, "metric", "value")
        .join(names, "county_fips", "left")
        .select(
            F.lit("county").alias("kind"),
            F.col("county_fips").alias("region"),
            F.coalesce("_name", F.concat(F.lit("FIPS "), F.col("county_fips"))).alias("name"),
            "metric", "value",
        )
    )
    index_metrics = ["zhvi_current", "zhvi_yoy_pct", "zhvi_3yr_cagr", "zhvi_5yr_cagr",
                     "zhvi_momentum"]
    city = index_features.unpivot("city", index_metrics, "metric", "value").select(
        F.lit("city").alias("kind"), F.col("city").alias("region"),
        F.col("city").alias("name"), "metric", "value",
    )
    return county.unionByName(city)
