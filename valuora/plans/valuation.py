"""Jobs built on the closed-form baseline valuation.

The baseline ``exp(a + b*sqft + c*beds)`` is fitted on prepared sold rows.
It gives every scoring and diagnostic report a transparent, reproducible
prediction; the trained model (see ``plans.model``) plugs into the same
scoring operators.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.functions.stats import clip
from valuora.operators import alerts, backtest, comparables
from valuora.operators import criteria as crit
from valuora.operators import diagnostics as diag
from valuora.operators import history, market, scoring
from valuora.operators import valuation as val
from valuora.operators.listings import SNAPSHOT_COLUMNS, deduplicate_snapshot_rows, listing_snapshot, typed_lines
from valuora.operators.prepare import prepare_untrimmed, price_trim
from valuora.operators.ranking import rank_rows
from valuora.plans import regional
from valuora.plans.prepared import prepared
from valuora.session import materialize, stage
from valuora.sources.tables import read_table


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted baseline coefficients (one row, materialized)."""
    return stage(spark, data_dir, "baseline_coefficients",
                 lambda: val.fit_log_linear(val.fitting_rows(prepared(spark, data_dir))))


def sold_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = val.fitting_rows(prepared(spark, data_dir))
    return diag.with_residuals(val.with_prediction(rows, coefficients(spark, data_dir)))


def active_targets(listed: DataFrame,
                   criteria: crit.BuyerCriteria = crit.BuyerCriteria()) -> DataFrame:
    return listed.filter(~F.col("sold") & F.col("city").isin(list(criteria.target_cities)))


def population(spark: SparkSession, data_dir: str,
               criteria: crit.BuyerCriteria = crit.BuyerCriteria()) -> DataFrame:
    """Active listings in the target cities: the scoring population."""
    return active_targets(prepared(spark, data_dir), criteria)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored population (materialized; every row keeps its prepared columns)."""
    def build():
        pop = val.with_prediction(population(spark, data_dir), coefficients(spark, data_dir))
        return scoring.score_population(pop)
    return stage(spark, data_dir, "baseline_scored", build)


def smearing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retransformation factor of the baseline log-linear fit."""
    return val.smearing_factor(val.fitting_rows(prepared(spark, data_dir)),
                               coefficients(spark, data_dir))


def calibration_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median actual/predicted, overall and per city."""
    rows = val.with_prediction(val.fitting_rows(prepared(spark, data_dir)),
                               coefficients(spark, data_dir))
    return diag.calibration_factors(rows)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold listing's baseline residual and percent error."""
    return sold_residuals(spark, data_dir).select(
        "source_path", "line_no", "price", "pred", "residual", "pct_error")


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.residual_summary(sold_residuals(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.regression_metrics(sold_residuals(spark, data_dir))


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.residual_trend(sold_residuals(spark, data_dir))


def tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.tier_accuracy(sold_residuals(spark, data_dir))


def spatial_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.spatial_residuals(sold_residuals(spark, data_dir))


def city_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.city_bias(sold_residuals(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of baseline residuals per city (3 or more rows)."""
    return diag.box_stats(sold_residuals(spark, data_dir), "residual", min_rows=3)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.qq_points(sold_residuals(spark, data_dir))


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return diag.residual_normality(sold_residuals(spark, data_dir))


def market_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions rescaled by the population's median price ratio."""
    pop = val.with_prediction(population(spark, data_dir), coefficients(spark, data_dir))
    return scoring.market_normalize(pop).select("source_path", "line_no", "pred",
                                                "predicted_price")


def low_confidence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.low_confidence(population(spark, data_dir)).select(
        "source_path", "line_no", "low_confidence", "confidence_reason")


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite value score of every active target listing."""
    return scored(spark, data_dir).select(
        "source_path", "line_no", "predicted_price", "pct_below_market", "value_score",
        "sqft_per_dollar", "rooms_per_100k", "composite_score")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows that also pass the buyer criteria."""
    return crit.apply_criteria(scored(spark, data_dir))


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-value listings passing the buyer criteria."""
    return scoring.top_deals(matches(spark, data_dir)).select(
        "rank", "source_path", "line_no", "mls_id", "city", "price", "predicted_price",
        "value_score", "composite_score")


def ranked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.ranked_listings(scored(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_summary(scored(spark, data_dir))


def explore_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explorer's filtered listings, scored among themselves, best first."""
    pop = val.with_prediction(crit.explore_filter(prepared(spark, data_dir)),
                              coefficients(spark, data_dir))
    result = scoring.score_population(pop).select(
        "source_path", "line_no", "mls_id", "city", "price", "predicted_price",
        "pct_below_market", "value_score", "composite_score")
    ranked = rank_rows(result, scoring.best_first(), "rank")
    return ranked.select("source_path", "line_no", "mls_id", "city", "price", "predicted_price",
                         "pct_below_market", "value_score", "composite_score",
                         F.col("rank").cast("int"))


def prepared_snapshot(spark: SparkSession, data_dir: str, snapshot: DataFrame) -> DataFrame:
    """The prepared table as it comes out of a listing snapshot of its own (materialized)."""
    return materialize(price_trim(prepare_untrimmed(
        snapshot, regional.price_index_features(spark, data_dir),
        regional.permit_features(spark, data_dir), regional.zip_income_table(spark, data_dir),
        read_table(spark, data_dir, "city_counties"))), "prepared-of-exports")


def scored_among(listed: DataFrame) -> DataFrame:
    """The active targets among prepared rows, scored by a valuation fitted on those rows."""
    fitted = materialize(val.fit_log_linear(val.fitting_rows(listed)), "coefficients-of-exports")
    return scoring.score_population(val.with_prediction(active_targets(listed), fitted))


def deals_from_exports(spark: SparkSession, data_dir: str, exports: DataFrame) -> DataFrame:
    """The top deals as they come out of the given export lines alone."""
    listed = prepared_snapshot(spark, data_dir, listing_snapshot(exports))
    return scoring.top_deals(crit.apply_criteria(scored_among(listed)))


def deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the top deals differ from those of the export day before."""
    exports = read_table(spark, data_dir, "listing_exports")
    day = F.to_date("exported_at")
    latest = exports.agg(F.max(day)).first()[0]
    before = deals_from_exports(spark, data_dir, exports.where(day < F.lit(latest)))
    return history.deal_changes(before, scoring.top_deals(matches(spark, data_dir)))


def deal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the discounts of past quarters came true, per discount band.

    Each quarter is scored on what was exported by its end. Its snapshot is the one of the
    quarter before, merged with the new lines alone. Quarters with fewer than
    ``backtest.MIN_EARLIER_SALES`` sales to fit have no rows.
    """
    lines = typed_lines(read_table(spark, data_dir, "listing_exports")).where("reason is null")
    starts = sorted(r[0] for r in read_table(spark, data_dir, "listing_exports").select(
        F.trunc("exported_at", "quarter")).distinct().collect())
    runs = spark.createDataFrame(
        [], "quarter date, mls_id string, price double, predicted_price double, pct_below_market double")
    held = None
    for start, following in zip(starts, starts[1:]):
        since, until = (F.lit(dt.datetime.combine(d, dt.time()).isoformat()).cast("timestamp_ntz")
                        for d in (start, following))
        new = lines.where((F.col("exported_at") >= since) & (F.col("exported_at") < until)).select(*SNAPSHOT_COLUMNS)
        held = materialize(deduplicate_snapshot_rows(new if held is None else held.unionAll(new)), "snapshot-of-quarter")
        listed = prepared_snapshot(spark, data_dir, held)
        if val.fitting_rows(listed).count() >= backtest.MIN_EARLIER_SALES:
            runs = runs.unionAll(materialize(scored_among(listed).select(
                F.lit(start).alias("quarter"), "mls_id", "price", "predicted_price", "pct_below_market"),
                "scored-quarter"))
    return backtest.deal_backtest(runs, lines)


def buyer_alerts(spark: SparkSession, data_dir: str, buyers: DataFrame) -> DataFrame:
    """Every buyer's own top deals; see ``operators.alerts`` for the columns of ``buyers``."""
    return alerts.buyer_alerts(scored(spark, data_dir), buyers)


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest similar sold homes of every active target listing."""
    return comparables.comparable_sales(population(spark, data_dir),
                                        prepared(spark, data_dir).where("sold"))


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of listing attributes, discounts and valuation errors, overall and per city."""
    active = prepared(spark, data_dir).where("not sold")
    sold = sold_residuals(spark, data_dir)
    measures = [
        (active, "price", F.col("price"), 40), (active, "sqft", F.col("sqft"), 35),
        (active, "price_per_sqft", F.when(F.col("sqft") > 0, F.col("price") / F.col("sqft")), 35),
        (active, "days_on_market", clip(F.col("days_on_market"), 0, 120), 30),
        (scored(spark, data_dir), "pct_below_market", clip(F.col("pct_below_market"), -30, 30), 40),
        (sold, "residual", F.col("residual"), 40),
        (sold, "pct_error", clip(F.col("pct_error"), -80, 80), 60),
    ]
    values = [rows.select(F.lit(name).alias("measure"), "city", value.cast("double").alias("value"))
              for rows, name, value, _ in measures]
    return market.histograms(reduce(DataFrame.unionAll, values),
                             {name: bins for _, name, _, bins in measures})
