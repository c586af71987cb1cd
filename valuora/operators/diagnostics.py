"""Model diagnostics over (actual, predicted) rows.

Inputs carry ``price`` (actual) and ``pred``; residual = pred - price and
pct_error = 100 * residual / price. Every table is an aggregate or a
per-row projection with one-row statistics attached; the only ordering
(QQ points) uses the distributed ranker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuora.functions.stats import finite, normal_quantile, summary
from valuora.operators.ranking import rank_rows

TREND_BINS = 16
TREND_LOW, TREND_HIGH = 5.0, 95.0
MIN_TREND_BIN = 5
TIERS = 5


def with_residuals(rows: DataFrame, pred_col: str = "pred") -> DataFrame:
    residual = F.col(pred_col) - F.col("price")
    return rows.withColumns({"residual": residual,
                             "pct_error": 100.0 * residual / F.col("price")})


def residual_summary(res: DataFrame) -> DataFrame:
    means = [F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean_residual"),
             F.avg("pct_error").alias("mean_pct_error")]
    medians = {"median_residual": ("residual", 0.5), "median_abs_residual": (F.abs("residual"), 0.5),
               "median_pct_error": ("pct_error", 0.5), "median_abs_pct_error": (F.abs("pct_error"), 0.5)}
    return summary(res, means, medians).select(
        "n", "mean_residual", "median_residual", "median_abs_residual",
        "mean_pct_error", "median_pct_error", "median_abs_pct_error")


def regression_metrics(res: DataFrame) -> DataFrame:
    """Dollar accuracy: RMSE, MAE, R^2 against the population variance, MAPE, hit rates."""
    ape = F.abs(F.col("pct_error"))
    n = F.count(F.lit(1))
    return res.agg(
        n.alias("n"),
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        F.avg(F.abs("residual")).alias("mae"),
        (1 - F.try_divide(F.avg(F.col("residual") ** 2), F.var_pop("price"))).alias("r2"),
        F.avg(ape).alias("mape"),
        *[(100.0 * F.count_if(ape <= t) / n).alias(f"within_{t}") for t in (10, 20, 30)],
    )


def residual_trend(res: DataFrame) -> DataFrame:
    """Mean prediction and residual in bins between prediction percentiles.

    Bin edges are the distinct values of 17 evenly spaced percentiles from
    p5 to p95; both ends of a bin are inclusive, so an edge value counts in
    two bins. The bins (at most 16) travel as one small array per row. Equal
    predictions have no bins, so there are no rows.
    """
    probs = [(TREND_LOW + i * (TREND_HIGH - TREND_LOW) / TREND_BINS) / 100.0
             for i in range(TREND_BINS + 1)]
    cuts = {f"_{i}": ("pred", p) for i, p in enumerate(probs)}
    edges = summary(res, [F.count(F.lit(1)).alias("n")], cuts).select(
        F.array_sort(F.array_distinct(F.array(*cuts))).alias("_e"))
    bins = edges.select(F.filter(
        F.transform(F.when(F.size("_e") > 1, F.sequence(F.lit(1), F.size("_e") - 1)),
                    lambda k: F.struct(k.alias("bin"), F.element_at("_e", k).alias("lo"),
                                       F.element_at("_e", k + 1).alias("hi"))),
        lambda b: b["lo"].isNotNull()).alias("_bins"))
    hits = (res.crossJoin(F.broadcast(bins))
            .select("pred", "residual", F.explode(F.filter(
                "_bins", lambda b: (b["lo"] <= F.col("pred")) & (F.col("pred") <= b["hi"])))
                .alias("_b")))
    return (hits.groupBy(F.col("_b.bin").alias("bin"), F.col("_b.lo").alias("lo"),
                         F.col("_b.hi").alias("hi"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pred").alias("mean_pred"),
                 F.avg("residual").alias("mean_residual"))
            .filter(F.col("n") >= MIN_TREND_BIN)
            .select(F.col("bin").cast("int"), "lo", "hi", "n", "mean_pred", "mean_residual"))


def tier_accuracy(res: DataFrame) -> DataFrame:
    """Accuracy per quintile of actual price; an edge value goes to the lower tier."""
    probs = [i / TIERS for i in range(1, TIERS)]
    cuts = {f"_{i}": ("price", p) for i, p in enumerate(probs)}
    edges = summary(res, [F.min("price").alias("_min"), F.max("price").alias("_max")], cuts).withColumn(
        "_inner", F.array(*cuts))
    bounds = edges.select(
        "_inner",
        F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max"))).alias("_all"))
    tiered = res.crossJoin(F.broadcast(bounds.select("_inner"))).withColumn(
        "tier", (F.size(F.filter("_inner", lambda e: e < F.col("price"))) + 1).cast("int"))
    ape = F.abs(F.col("pct_error"))
    per_tier = tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(ape).alias("_mape"),
        (100.0 * F.count_if(ape <= 10) / F.count(F.lit(1))).alias("_w10"),
        (100.0 * F.count_if(ape <= 20) / F.count(F.lit(1))).alias("_w20"))
    all_tiers = bounds.select(F.posexplode(F.sequence(F.lit(1), F.lit(TIERS))).alias("_i", "tier"),
                              "_all").select(
        F.col("tier").cast("int").alias("tier"),
        F.element_at("_all", F.col("tier")).alias("lo"),
        F.element_at("_all", F.col("tier") + 1).alias("hi"))
    return all_tiers.join(per_tier, "tier", "left").select(
        "tier", "lo", "hi",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("_mape", F.lit(0.0)).alias("mape"),
        F.coalesce("_w10", F.lit(0.0)).alias("within_10"),
        F.coalesce("_w20", F.lit(0.0)).alias("within_20"))


def spatial_residuals(res: DataFrame, min_points: int = 10) -> DataFrame:
    """Residuals at usable coordinates, with the p90 of their size."""
    kept = res.filter(finite(F.col("latitude")) & finite(F.col("longitude"))
                      & (F.col("latitude") != 0) & (F.col("longitude") != 0))
    stats = summary(kept, [F.count(F.lit(1)).alias("_n")], {"p90_abs": (F.abs("residual"), 0.9)})
    return (kept.crossJoin(F.broadcast(stats)).filter(F.col("_n") >= min_points)
            .select("source_path", "line_no", "latitude", "longitude", "residual", "p90_abs"))


def city_bias(res: DataFrame, min_rows: int = 3) -> DataFrame:
    return summary(res.filter(F.col("city").isNotNull()), [F.count(F.lit(1)).alias("n")],
                   {"median_actual": ("price", 0.5), "median_predicted": ("pred", 0.5)}, ["city"]).filter(
        F.col("n") >= min_rows)


def box_stats(rows: DataFrame, value_col: str, group_col: str = "city",
              min_rows: int = 1, spread: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (last values inside 1.5 IQR) and outlier counts per group."""
    grouped = rows.filter(F.col(group_col).isNotNull() & F.col(value_col).isNotNull())
    q = summary(grouped, [F.count(F.lit(1)).alias("n")], {
        "q1": (value_col, 0.25), "median": (value_col, 0.5), "q3": (value_col, 0.75)}, [group_col]).filter(
        F.col("n") >= min_rows)
    fences = q.withColumns({"_lo": F.col("q1") - spread * (F.col("q3") - F.col("q1")),
                            "_hi": F.col("q3") + spread * (F.col("q3") - F.col("q1"))})
    x = F.col(value_col)
    whiskers = (grouped.join(fences.select(group_col, "_lo", "_hi"), group_col)
                .groupBy(group_col)
                .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_lo"),
                     F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_hi"),
                     F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers")))
    return q.join(whiskers, group_col).select(
        group_col, F.col("n").cast("long"), "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("n_outliers").cast("long"))


def qq_points(res: DataFrame) -> DataFrame:
    """Sorted residuals over their population deviation, against normal quantiles."""
    stats = res.agg(F.count(F.lit(1)).alias("_n"), F.stddev_pop("residual").alias("_sd"))
    ranked = rank_rows(res.select("residual", "source_path", "line_no"),
                       [F.col("residual").asc(), F.col("source_path").asc(),
                        F.col("line_no").asc()], "i")
    return ranked.crossJoin(F.broadcast(stats)).select(
        F.col("i").cast("long"),
        normal_quantile((F.col("i") - 0.5) / F.col("_n")).alias("theoretical"),
        F.try_divide(F.col("residual"), F.col("_sd")).alias("sample"))


def residual_normality(res: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Jarque-Bera test on population moments of all residuals."""
    m = res.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("_mu"))
    centred = res.crossJoin(F.broadcast(m.select("_mu"))).select(
        (F.col("residual") - F.col("_mu")).alias("d"))
    mom = centred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("d") ** 2).alias("m2"),
                      F.avg(F.col("d") ** 3).alias("m3"), F.avg(F.col("d") ** 4).alias("m4"))
    skew = F.try_divide(F.col("m3"), F.pow("m2", 1.5))
    kurt = F.try_divide(F.col("m4"), F.col("m2") ** 2) - 3
    jb = F.col("n") / 6.0 * (skew ** 2 + kurt ** 2 / 4.0)
    return mom.select(F.col("n").cast("long"), skew.alias("skewness"), kurt.alias("kurtosis"),
                      jb.alias("jb"), F.exp(-jb / 2).alias("p_value"),
                      (F.exp(-jb / 2) > alpha).alias("normal"))


def calibration_factors(rows: DataFrame, min_city_rows: int = 5,
                        tolerance: float = 0.03) -> DataFrame:
    """Median actual/predicted overall and per city (cities with enough rows)."""
    with_ratio = rows.filter(F.col("pred").isNotNull()).withColumn(
        "_ratio", F.col("price") / F.col("pred"))
    rows_and_median = [F.count(F.lit(1)).alias("n")], {"factor": ("_ratio", 0.5)}
    overall = summary(with_ratio, *rows_and_median).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("city"), "factor", "n")
    cities = (summary(with_ratio.filter(F.col("city").isNotNull()), *rows_and_median, ["city"])
              .filter(F.col("n") >= min_city_rows)
              .select(F.lit("city").alias("level"), "city", "factor", "n"))
    both = overall.unionByName(cities)
    return both.select("level", "city", "factor", F.col("n").cast("long"),
                       (F.abs(F.col("factor") - 1) > tolerance).alias("off"))
