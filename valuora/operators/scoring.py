"""Value scoring of a listing population.

Every batch statistic (the market ratio, the outlier ranges, the min and max
of each score component) is taken over the population being scored, so a
listing's score depends on its peers. Each statistic is a one-row aggregate
attached by a broadcast cross join; the population itself is never sorted
or collected, except for the final top-k, which Spark plans as a per-task
bounded heap (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.functions.stats import clip, finite, minmax_norm, quantile, summary
from valuora.operators.ranking import rank_rows

MIN_RATIOS_FOR_NORMALIZATION = 10
OUTLIER_COLUMNS = (("sqft", "sqft"), ("price", "price"), ("lot_sqft", "lot size"))
WEIGHTS = {"value": 0.60, "sqft": 0.25, "rooms": 0.15}
WEIGHTS_WITH_ADU = {"value": 0.50, "sqft": 0.20, "rooms": 0.12, "adu": 0.18}
VALUE_CLIP = 0.5
MIN_VALUE_SCORE = 0.05
TOP_N = 15
AT_MARKET = 1e-12


def market_normalize(pop: DataFrame, pred_col: str = "pred",
                     out_col: str = "predicted_price", accuracy: int | None = None) -> DataFrame:
    """Scale predictions by the population's median price/prediction ratio.

    Applied only when at least ten rows have a finite, positive ratio.
    """
    ratio = F.when(
        (F.col("price") > 0) & (F.col(pred_col) > 0) & finite(F.col("price"))
        & finite(F.col(pred_col)), F.col("price") / F.col(pred_col))
    stats = summary(pop, [F.count(ratio).alias("_nr")], {"_mr": (ratio, 0.5)}, accuracy=accuracy)
    factor = F.when(F.col("_nr") >= MIN_RATIOS_FOR_NORMALIZATION, F.col("_mr")).otherwise(1.0)
    return (pop.crossJoin(F.broadcast(stats))
            .withColumn(out_col, F.col(pred_col) * factor).drop("_nr", "_mr"))


def low_confidence(pop: DataFrame, columns=OUTLIER_COLUMNS, accuracy: int | None = None,
                   low: float = 0.05, high: float = 0.95, spread: float = 1.5) -> DataFrame:
    """Flag size, price and lot values far outside the population's range."""
    aggs = []
    for col, _ in columns:
        aggs += [quantile(col, low, accuracy).alias(f"_lo_{col}"),
                 quantile(col, high, accuracy).alias(f"_hi_{col}")]
    stats = pop.agg(*aggs)
    flags = []
    for col, label in columns:
        lo, hi, x = F.col(f"_lo_{col}"), F.col(f"_hi_{col}"), F.col(col)
        w = hi - lo
        out = F.coalesce((x < lo - spread * w) | (x > hi + spread * w), F.lit(False))
        flags.append((out, label))
    reason = F.concat_ws("; ", *[F.when(out, F.lit(f"{label} out-of-range"))
                                 for out, label in flags])
    any_out = F.lit(False)
    for out, _ in flags:
        any_out = any_out | out
    drop = [f"_{s}_{c}" for c, _ in columns for s in ("lo", "hi")]
    return (pop.crossJoin(F.broadcast(stats))
            .withColumns({"low_confidence": any_out, "confidence_reason": reason})
            .drop(*drop))


def value_metrics(df: DataFrame, pred_col: str = "predicted_price") -> DataFrame:
    """Discount to prediction and size and rooms per dollar."""
    pp = F.col(pred_col)
    # A price equal to the prediction up to rounding (the median-ratio row of
    # the market normalization) is exactly at market.
    gap = F.when(F.abs(pp - F.col("price")) <= AT_MARKET * F.abs(F.col("price")), F.lit(0.0)) \
        .otherwise(pp - F.col("price"))
    pct = F.try_divide(F.lit(100.0) * gap, pp)
    return df.withColumns({
        "pct_below_market": pct,
        "value_score": pct / 100.0,
        "sqft_per_dollar": F.try_divide(F.col("sqft"), F.col("price")),
        "rooms_per_100k": F.try_divide(F.col("beds") + F.col("baths"), F.col("price")) * 100000.0,
    })


def composite(df: DataFrame, adu_offset_col: str | None = None) -> DataFrame:
    """Weighted sum of min-max normalized components over the population.

    With ``adu_offset_col`` the accessory-unit offset becomes a fourth
    component, but only when some row has a positive offset.
    """
    clipped = clip(F.col("value_score"), -VALUE_CLIP, VALUE_CLIP)
    parts = {"value": clipped, "sqft": F.col("sqft_per_dollar"), "rooms": F.col("rooms_per_100k")}
    if adu_offset_col:
        parts["adu"] = F.col(adu_offset_col)
    aggs = []
    for k, x in parts.items():
        aggs += [F.min(x).alias(f"_min_{k}"), F.max(x).alias(f"_max_{k}")]
    if adu_offset_col:
        aggs.append(F.max(F.col(adu_offset_col) > 0).alias("_any_adu"))
    stats = df.agg(*aggs)
    norm = {k: minmax_norm(x, F.col(f"_min_{k}"), F.col(f"_max_{k}")) for k, x in parts.items()}
    base = sum((F.lit(WEIGHTS[k]) * norm[k] for k in WEIGHTS), F.lit(0.0))
    score = base
    if adu_offset_col:
        with_adu = sum((F.lit(WEIGHTS_WITH_ADU[k]) * norm[k] for k in WEIGHTS_WITH_ADU),
                       F.lit(0.0))
        score = F.when(F.coalesce(F.col("_any_adu"), F.lit(False)), with_adu).otherwise(base)
    inputs_present = (F.col("value_score").isNotNull() & F.col("sqft_per_dollar").isNotNull()
                      & F.col("rooms_per_100k").isNotNull())
    drop = [c for c in stats.columns]
    return (df.crossJoin(F.broadcast(stats))
            .withColumn("composite_score", F.when(inputs_present, score)).drop(*drop))


def score_population(pop: DataFrame, pred_col: str = "pred", accuracy: int | None = None,
                     adu_offset_col: str | None = None) -> DataFrame:
    """Market normalization, outlier flags, value metrics and composite score."""
    normalized = market_normalize(pop, pred_col, accuracy=accuracy)
    flagged = low_confidence(normalized, accuracy=accuracy)
    return composite(value_metrics(flagged), adu_offset_col)


def best_first() -> list[Column]:
    return [F.col("composite_score").desc_nulls_last(), F.col("source_path").asc(),
            F.col("line_no").asc()]


def top_deals(scored_matches: DataFrame, min_value_score: float = MIN_VALUE_SCORE,
              top_n: int = TOP_N) -> DataFrame:
    """The best ``top_n`` qualifying rows; the best overall only if none qualifies."""
    qualifies = F.coalesce(F.col("value_score") >= min_value_score, F.lit(False))
    any_q = scored_matches.agg(F.max(qualifies.cast("int")).alias("_any"))
    pool = (scored_matches.crossJoin(F.broadcast(any_q))
            .filter(qualifies | (F.coalesce(F.col("_any"), F.lit(0)) == 0)).drop("_any"))
    top = pool.orderBy(*best_first()).limit(top_n)
    # The window below only sees the top_n rows left after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*best_first())).cast("int"))


def discount_band(pct: Column) -> Column:
    """How far below the market a price is, in words; NULL counts as not at all."""
    return (F.when(pct >= 10, "high").when(pct >= 5, "medium").when(pct > 0, "low")
            .otherwise("none"))


def ranked_listings(scored: DataFrame) -> DataFrame:
    """Every scored row with its rank, price per sqft, savings and band."""
    needed = scored.select("composite_score", "source_path", "line_no", "sqft", "price",
                           "predicted_price", "pct_below_market")
    ranked = rank_rows(needed, best_first(), "rank")
    return ranked.select(
        "rank", "source_path", "line_no",
        F.when(F.col("sqft") > 0, F.col("price") / F.col("sqft")).alias("price_per_sqft"),
        (F.col("predicted_price") - F.col("price")).alias("savings"),
        discount_band(F.col("pct_below_market")).alias("band"),
    )


def score_summary(scored: DataFrame) -> DataFrame:
    n_below = F.count_if(F.col("value_score") > 0)
    return summary(scored, [
        F.count(F.lit(1)).alias("n"), n_below.alias("n_below"),
        F.try_divide(n_below.cast("double"), F.count(F.lit(1)).cast("double")).alias("share_below"),
        F.count_if(F.col("value_score") >= 0.05).alias("n_ge_5"),
        F.count_if(F.col("value_score") >= 0.10).alias("n_ge_10"),
    ], {"median_predicted": ("predicted_price", 0.5), "median_price": ("price", 0.5),
        "median_pct_below": ("pct_below_market", 0.5)}).select(
        "n", "median_predicted", "median_price", "median_pct_below", "n_below", "share_below", "n_ge_5", "n_ge_10")


def deal_kpis(matches: DataFrame, deals: DataFrame, likely_keys: DataFrame) -> DataFrame:
    """Headline numbers over the buyer's matches and the published deals."""
    likely = matches.join(likely_keys, ["source_path", "line_no"], "left_semi")
    m = summary(matches, [
        F.count(F.lit(1)).alias("matches"),
        F.array_join(F.array_sort(F.collect_set("city")), ", ").alias("cities"),
    ], {"median_price": ("price", 0.5), "median_pct_below": ("pct_below_market", 0.5)})
    d = deals.agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg("pct_below_market").alias("mean_discount_pct"),
        F.avg(F.col("predicted_price") - F.col("price")).alias("mean_savings"),
    )
    lk = likely.agg(F.count(F.lit(1)).alias("likely_adus"))
    return m.crossJoin(d).crossJoin(lk).select(
        F.col("matches").cast("long"), F.col("deals").cast("long"), "median_price",
        "median_pct_below", "cities", F.col("likely_adus").cast("long"),
        "mean_discount_pct", "mean_savings")
