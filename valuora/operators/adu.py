"""Accessory dwelling unit (ADU) evidence, rent and affordability.

Evidence comes from two places: wording in the listing description (counted
with one JVM regular expression per phrase family, so the text never leaves
the executor's code-generated stage) and the room layout. Rent comes from a
per-ZIP base rent table, which is a small dimension joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuora.functions.parse import to_double
from valuora.functions.stats import quantile

# Phrases that name or let an accessory unit outright.
STRONG_PHRASES = (
    "adu", "accessory dwelling", "mother-in-law", "rental income", "income property",
    "house hack", "tenant", "currently renting", "separate entrance", "second kitchen",
    "kitchenette", "basement apartment",
)
# Phrases that suggest one; the general count includes the strong phrases too.
GENERAL_ONLY_PHRASES = (
    "in-law", "guest house", "granny", "casita", "walkout basement", "lower-level",
    "upstairs unit", "private entrance", "secondary suite", "separate living",
    "separate laundry", "multi-generational", "rental potential", "income potential",
)
# Wording of homes that are not built yet (they cannot have an existing unit).
NEW_BUILD_PHRASES = (
    "to be built", "under construction", "new construction", "choose your finishes",
    "pre-sale", "ready to build", "select your lot",
)

# Rent multiplier over the one-bedroom base rent, by unit bedrooms 1 to 5.
RENT_MULTIPLIERS = (1.0, 1.35, 1.65, 1.9, 2.1)
DEFAULT_BASE_RENT = 1000.0
DOWN_PAYMENT = 0.05
TERM_MONTHS = 360


def phrase_pattern(phrases) -> str:
    """Case-insensitive alternation, longest phrase first, whole words only.

    A phrase counts only when no letter or digit touches either end; at each
    position the longest phrase that fits wins.
    """
    alternation = "|".join(sorted(phrases, key=lambda p: (-len(p), p)))
    return rf"(?i)(?<![\p{{L}}\p{{Nd}}])(?:{alternation})(?![\p{{L}}\p{{Nd}}])"


def keyword_score(text: Column, strong=STRONG_PHRASES,
                  general_only=GENERAL_ONLY_PHRASES) -> Column:
    """0..1 score from non-overlapping counts of general (n) and strong (s) hits."""
    n = F.regexp_count(text, F.lit(phrase_pattern(tuple(strong) + tuple(general_only))))
    s = F.regexp_count(text, F.lit(phrase_pattern(strong)))
    score = (
        F.when(n == 0, F.lit(0.0))
        .when(s >= 3, F.lit(1.0))
        .when(s == 2, F.least(F.lit(0.7) + F.lit(0.1) * n, F.lit(1.0)))
        .when(s == 1, F.least(F.lit(0.55) + F.lit(0.1) * n, F.lit(0.95)))
        .otherwise(F.least(F.lit(0.25) + F.lit(0.1) * n, F.lit(0.65)))
    )
    return F.when(text.isNull(), F.lit(0.0)).otherwise(score)


def new_build_flag(text: Column, phrases=NEW_BUILD_PHRASES) -> Column:
    """Whether the text holds not-yet-built wording (case-insensitive)."""
    pattern = "(?i)(" + "|".join(phrases) + ")"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def structural_score(beds: Column, baths: Column, sqft: Column) -> Column:
    """0..1 score from a layout with more rooms and baths than one household needs."""
    rooms = beds + baths
    size_term = (F.when(rooms >= 16, 0.45).when(rooms >= 14, 0.30)
                 .when(rooms >= 12, 0.15).otherwise(0.0))
    excess = baths - (F.lit(1.0) + (beds - 1) / 2)
    bath_term = F.when(
        beds > 0,
        F.when(excess >= 2, 0.20).when(excess >= 1, 0.10).otherwise(0.0)
        + F.when(baths >= beds, 0.10).otherwise(0.0),
    ).otherwise(0.0)
    big_term = F.when((beds >= 7) & (baths >= 5), 0.10).otherwise(0.0)
    area_term = F.coalesce(
        F.when((sqft >= 5000) & (beds >= 8), 0.15).when((sqft >= 4500) & (beds >= 7), 0.10)
        .otherwise(0.0), F.lit(0.0))
    total = F.least(size_term + bath_term + big_term + area_term, F.lit(1.0))
    return F.when(beds.isNull() | baths.isNull(), F.lit(0.0)).otherwise(total)


def with_evidence(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Keyword, new-build and layout evidence columns."""
    text = F.col(text_col)
    return df.withColumns({
        "adu_keyword_score": keyword_score(text),
        "new_build": new_build_flag(text),
        "adu_structural_score": structural_score(F.col("beds"), F.col("baths"), F.col("sqft")),
    })


def with_detection(df: DataFrame) -> DataFrame:
    """Combined confidence (halved for new builds) and the likely flag."""
    kw, st = F.col("adu_keyword_score"), F.col("adu_structural_score")
    raw = F.greatest(kw, st) + F.lit(0.3) * F.least(kw, st)
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    conf = F.when(F.col("new_build"), clipped / 2).otherwise(clipped)
    likely = F.when(kw > 0, conf >= 0.3).otherwise(conf >= 0.5)
    return df.withColumns({"adu_confidence": conf}).withColumn(
        "adu_likely", F.coalesce(likely, F.lit(False)))


def unit_bedrooms(beds: Column) -> Column:
    """Bedrooms the accessory unit likely has: small homes give 1, at most 5."""
    split = beds - F.least(F.lit(4.0), F.ceil(beds / 2).cast("double"))
    held = F.least(F.greatest(split.cast("int"), F.lit(1)), F.lit(5))
    return F.when(beds.isNull() | (beds < 4), F.lit(1)).otherwise(held)


def with_rent(df: DataFrame, base_rents: DataFrame,
              default_rent: float = DEFAULT_BASE_RENT) -> DataFrame:
    """Unit bedrooms and monthly rent (half-even rounding), 0 unless likely."""
    rents = base_rents.select(F.col("zip_code").alias("_rent_zip"),
                              F.col("base_rent").alias("_base"))
    mult = F.array(*[F.lit(m) for m in RENT_MULTIPLIERS])
    beds_u = unit_bedrooms(F.col("beds"))
    rent = F.bround(F.coalesce(F.col("_base"), F.lit(default_rent)) * F.element_at(mult, beds_u), 0)
    joined = df.withColumn("_rent_zip", F.substring(F.col("zip_code"), 1, 5)).join(
        rents, "_rent_zip", "left")
    return joined.withColumns({
        "estimated_adu_beds": F.when(F.col("adu_likely"), beds_u).otherwise(0).cast("int"),
        "estimated_adu_rent": F.when(F.col("adu_likely"), rent).otherwise(0.0),
    }).drop("_rent_zip", "_base")


def monthly_payment(price: Column, rate_pct: Column, down: float = DOWN_PAYMENT,
                    months: int = TERM_MONTHS) -> Column:
    """Fixed-rate mortgage payment; NULL unless the price is positive."""
    loan = price * (1 - down)
    r = rate_pct / 1200.0
    growth = F.pow(1 + r, F.lit(float(months)))
    amortized = loan * r * growth / (growth - 1)
    return F.when(price > 0, F.when(r == 0, loan / months).otherwise(amortized))


def with_affordability(df: DataFrame, rate: DataFrame) -> DataFrame:
    """Payment at the current rate and the net cost after unit rent."""
    r = rate.select(F.col("rate_pct").alias("mortgage_rate"))
    withrate = df.crossJoin(F.broadcast(r))
    pay = monthly_payment(F.col("price"), F.col("mortgage_rate"))
    return withrate.withColumns({"estimated_mortgage": pay}).withColumns({
        "net_monthly_cost": F.col("estimated_mortgage") - F.col("estimated_adu_rent"),
        "monthly_savings": F.col("estimated_adu_rent"),
    })


def assess(df: DataFrame, base_rents: DataFrame, rate: DataFrame) -> DataFrame:
    """The whole accessory-unit analysis, one output row per input row."""
    return with_affordability(with_rent(with_detection(with_evidence(df)), base_rents), rate)


def summary(assessed: DataFrame) -> DataFrame:
    likely = F.col("adu_likely")
    conf = F.col("adu_confidence")
    return assessed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(likely).alias("likely"),
        F.count_if(F.col("adu_keyword_score") > 0).alias("keyword_matched"),
        F.count_if(likely & (F.col("adu_keyword_score") == 0)).alias("structural_only"),
        F.count_if(F.col("estimated_adu_rent") > 0).alias("with_rent"),
        F.avg(F.when(likely, F.col("estimated_adu_rent"))).alias("mean_rent"),
        F.avg(F.when(likely, F.col("estimated_mortgage"))).alias("mean_payment"),
        F.avg(F.when(likely, F.col("net_monthly_cost"))).alias("mean_net_cost"),
        F.count_if(conf >= 0.7).alias("high"),
        F.count_if((conf >= 0.3) & (conf < 0.7)).alias("medium"),
    )


def offset_share(rent: Column, payment: Column) -> Column:
    """Share of the payment the unit's rent covers, 0..1; undefined is 0."""
    share = F.coalesce(F.try_divide(rent, payment), F.lit(0.0))
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def affordability_trend(sales: DataFrame, rates: DataFrame, default_pct: float = 6.5) -> DataFrame:
    """Mortgage burden of the median sold home per city and month of sale.

    Each month takes the latest rate known by its end. Rates travel as one row
    with an entry per calendar month.
    """
    months = sales.where(F.col("city").isNotNull() & F.col("sold_date").isNotNull()).groupBy(
        "city", F.trunc("sold_date", "month").alias("month")).agg(
        F.count("*").alias("n_sales"), quantile("price", 0.5).alias("median_price"),
        quantile(F.when(F.col("feat_median_income") != 0, F.col("feat_median_income")), 0.5)
        .alias("median_income"))
    known = (rates.select(F.col("observation_date").cast("date").alias("day"),
                          to_double(F.col("mortgage30us").cast("string")).alias("rate"))
             .where("day is not null and rate is not null").groupBy("day").agg(F.avg("rate").alias("rate"))
             .groupBy(F.trunc("day", "month").alias("month")).agg(F.max_by("rate", "day").alias("rate"))
             .agg(F.collect_list(F.struct("month", "rate")).alias("rates")))
    latest = F.array_max(F.filter("rates", lambda r: r["month"] <= F.col("month")))["rate"]
    paid = months.crossJoin(F.broadcast(known)).withColumn(
        "rate_pct", F.coalesce(latest, F.lit(default_pct))).withColumn(
        "monthly_payment", monthly_payment(F.col("median_price"), F.col("rate_pct")))
    return paid.select(
        "city", "month", "n_sales", "median_price", "rate_pct", "monthly_payment", "median_income",
        F.try_divide(1200 * F.col("monthly_payment"), F.col("median_income")).alias("payment_share"))
