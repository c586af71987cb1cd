"""Model jobs: training population, splits, fits, cross-validation, the saved
bundle, predictions, explanations and the daily deal job.

The bundle lives under ``<checkpoint folder>/valuora-models/<data key>`` unless
a folder is given; it is trained only on request or when none exists.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.operators import adu as adu_ops
from valuora.operators import backtest
from valuora.operators import criteria as crit
from valuora.operators import diagnostics as diag
from valuora.operators import model as ops
from valuora.operators import prepare as prep_ops
from valuora.operators import scoring
from valuora.plans import regional
from valuora.plans.prepared import prepared
from valuora.plans.valuation import population
from valuora.session import checkpoint_dir, has_scratch_checkpoint, stage
from valuora.sources.tables import read_table

KEY = ops.KEY
# Session setting naming the bundle folder explicitly.
MODEL_DIR_KEY = "spark.valuora.modelDir"
SETTINGS = ops.ModelSettings()
_BUNDLES: dict[tuple[str, str], ops.Bundle] = {}


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with model inputs, label, weight, stratum and holdout flag."""
    def build():
        train = ops.training_set(ops.model_rows(prepared(spark, data_dir)))
        return ops.stratified_holdout(train)
    return stage(spark, data_dir, "training_frame", build)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the valuation model trains on, with label and recency weight."""
    return training_frame(spark, data_dir).select(*KEY, "mode", "label", "weight")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-quintile stratum and holdout flag per training row."""
    return training_frame(spark, data_dir).select(*KEY, "stratum", "is_holdout")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature median, mean and deviation over the training rows."""
    return ops.feature_spec(training_frame(spark, data_dir)).to_frame(spark)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted ridge coefficients on standardized features, with intercept."""
    rows = training_frame(spark, data_dir)
    model = ops.fit_candidate("ridge", rows, True, SETTINGS)
    return ops.ridge_coefficients(model, ops.feature_spec(rows), spark)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the training part; log RMSE on the holdout."""
    return ops.holdout_fit_report("forest", training_frame(spark, data_dir), SETTINGS)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the training part; log RMSE on the holdout."""
    return ops.holdout_fit_report("boosted", training_frame(spark, data_dir), SETTINGS)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold comparison of ridge, forest and boosted candidates."""
    part = training_frame(spark, data_dir).filter(~F.col("is_holdout"))
    return stage(spark, data_dir, "cross_validation", lambda: ops.cross_validate(part, settings=SETTINGS))


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the bundle for ``data_dir`` lives unless a folder is given.

    ``spark.valuora.modelDir`` names it explicitly. Otherwise it is under the
    shared checkpoint folder when the session names one; in local mode
    without one (or with a per-session scratch one), under the machine's
    temporary folder, so later local sessions reuse the bundle. The key
    covers the data folder, the feature list and the model settings, so a
    change to either trains a new bundle.
    """
    configured = spark.conf.get(MODEL_DIR_KEY, None)
    if configured:
        return configured
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    base = None if has_scratch_checkpoint(spark) else shared
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir or pass model_dir")
        base = tempfile.gettempdir()
    key = "|".join([data_dir, ",".join(ops.BASE_FEATURES), repr(SETTINGS), ops.BUNDLE_FORMAT])
    return os.path.join(base, "valuora-models", hashlib.sha1(key.encode()).hexdigest()[:16])


def bundle(spark: SparkSession, data_dir: str, model_dir: str | None = None,
           retrain: bool = False) -> ops.Bundle:
    """The saved bundle, trained first when asked to or when none exists."""
    path = model_dir or default_model_dir(spark, data_dir)
    key = (spark.sparkContext.applicationId, path)
    if not retrain and key in _BUNDLES:
        return _BUNDLES[key]
    if retrain or not ops.Bundle.exists(spark, path):
        frame = training_frame(spark, data_dir)
        fitted, holdout, calib = ops.train_bundle(frame, cross_validate(spark, data_dir), SETTINGS)
        fitted.save(path, holdout, calib)
    loaded = ops.Bundle.load(spark, path)
    _BUNDLES[key] = loaded
    return loaded


def train_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata of the trained, calibrated and saved valuation model."""
    return ops.metadata_frame(spark, bundle(spark, data_dir).metadata)


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's calibration factors."""
    return bundle(spark, data_dir).table(spark, "calibration")


def predict(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Calibrated predictions of the saved bundle for prepared-style rows."""
    b = bundle(spark, data_dir)
    raw = ops.predict_raw(b.model, ops.model_rows(rows))
    return ops.apply_calibration(raw, calibration(spark, data_dir), b.metadata["smearing"])


def predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle predictions for every prepared listing."""
    return predict(spark, data_dir, prepared(spark, data_dir)).select(
        *KEY, "raw_prediction", "predicted_price")


def scored_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active target listings scored with the bundle's predictions (materialized)."""
    def build():
        pred = predict(spark, data_dir, population(spark, data_dir)).withColumnRenamed(
            "predicted_price", "model_price").drop("raw_prediction", "_zip5",
                                                    "adu_structural_score")
        return scoring.score_population(pred, pred_col="model_price")
    trained = hashlib.sha1(repr(bundle(spark, data_dir).metadata).encode()).hexdigest()
    return stage(spark, data_dir, f"model_scored-{trained[:16]}", build)


def score_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active target listing scored with the saved valuation model."""
    return scored_with_model(spark, data_dir).select(
        *KEY, "mls_id", "predicted_price", "low_confidence", "confidence_reason",
        "pct_below_market", "value_score", "composite_score")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates ranked on a plain seeded 80/20 split of dollar prices."""
    rows = training_frame(spark, data_dir).withColumn("_h", ops.key_hash(ops.SEED, "leaderboard"))
    ranked = ops.rank_rows(rows, [F.col("_h").asc(), F.col("source_path").asc(),
                                  F.col("line_no").asc()], "_r")
    n = ranked.count()
    n_test = int(round(0.2 * n))
    fit_rows = ranked.filter(F.col("_r") > n_test).withColumn("dollars", F.col("price"))
    test_rows = ranked.filter(F.col("_r") <= n_test)
    data = ops.training_rows(fit_rows, label="dollars")

    def run(cand):
        pred = ops.predict_raw(ops.fit_models(cand, data, SETTINGS)[0], test_rows, "pred")
        m = ops.dollar_metrics(pred, predicted="pred").first()
        return (cand, m["rmse"], m["mae"], m["r2"], m["mape"])

    # Each fit is a distributed job; they are launched together from threads.
    with ThreadPoolExecutor(max_workers=len(ops.CANDIDATES)) as pool:
        results = list(pool.map(run, ops.CANDIDATES))
    board = spark.createDataFrame(results, "candidate string, rmse double, mae double, "
                                           "r2 double, mape double")
    # Three rows: the window ranks the candidates, not listings.
    return board.withColumn("rank", F.row_number().over(
        Window.orderBy("rmse", "candidate")).cast("int")).select(
        "rank", "candidate", "rmse", "mae", "r2", "mape")


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """The largest ridge coefficients, classed and labelled."""
    coefs = fit_ridge(spark, data_dir).filter(F.col("feature") != "(intercept)")
    top = coefs.withColumn("importance", F.abs("coefficient")).orderBy(
        F.desc("importance"), F.asc("feature")).limit(top_n)
    # The window ranks only the top_n rows left after the limit.
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int")).select(
        "rank", "feature", "importance", ops.feature_category(F.col("feature")).alias("category"),
        ops.feature_label(F.col("feature")).alias("label"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall in R^2 on the saved holdout rows when each feature of the saved model is shuffled."""
    saved = bundle(spark, data_dir)
    return ops.permutation_importance(saved.model, saved.spec.names, saved.table(spark, "holdout"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation error of the winning candidate as data grows."""
    best = bundle(spark, data_dir).candidate
    return ops.learning_curve(training_frame(spark, data_dir), best, SETTINGS)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved holdout rows predicted by the reloaded bundle, in dollars (materialized)."""
    saved = bundle(spark, data_dir)

    def build():
        rows = saved.table(spark, "holdout").drop("raw_prediction")
        return predict(spark, data_dir, rows).withColumnRenamed("predicted_price", "pred")
    return stage(spark, data_dir, f"holdout_predictions-{hashlib.sha1(saved.path.encode()).hexdigest()[:16]}", build)


def diagnostic_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every diagnostic table for the saved model's holdout predictions."""
    res = diag.with_residuals(holdout_predictions(spark, data_dir))
    return {
        "residuals": res.select(*KEY, "price", "pred", "residual", "pct_error"),
        "residual_summary": diag.residual_summary(res),
        "regression_metrics": diag.regression_metrics(res),
        "residual_trend": diag.residual_trend(res),
        "tier_accuracy": diag.tier_accuracy(res),
        "spatial_residuals": diag.spatial_residuals(res),
        "city_bias": diag.city_bias(res),
        "box_stats": diag.box_stats(res, "residual", min_rows=3),
        "qq_points": diag.qq_points(res),
        "residual_normality": diag.residual_normality(res),
    }


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the saved model's holdout accuracy, residual summary and normality."""
    tables = diagnostic_tables(spark, data_dir)
    summary = tables["residual_summary"].drop("n")
    normal = tables["residual_normality"].drop("n")
    return tables["regression_metrics"].crossJoin(summary).crossJoin(normal)


def model_tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's holdout accuracy per quintile of actual price."""
    return diagnostic_tables(spark, data_dir)["tier_accuracy"]


def model_city_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median actual and predicted holdout price per city, for the saved model."""
    return diagnostic_tables(spark, data_dir)["city_bias"]


def model_spatial_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's holdout residuals on the map."""
    return diagnostic_tables(spark, data_dir)["spatial_residuals"]


def model_residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's mean holdout residual in bins of predicted price."""
    return diagnostic_tables(spark, data_dir)["residual_trend"]


def model_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the saved model's holdout residuals per city."""
    return diagnostic_tables(spark, data_dir)["box_stats"]


def model_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal QQ points of the saved model's holdout residuals."""
    return diagnostic_tables(spark, data_dir)["qq_points"]


def find_deals(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """The daily job: best-value listings that meet the buyer's criteria.

    Snapshot, enrichment and preparation; the saved model (trained when
    missing); scoring of all active target listings; accessory-unit rent and
    affordability; buyer criteria; the published top deals.
    """
    scored = scored_with_model(spark, data_dir)
    matches = crit.apply_criteria(scored)
    assessed = adu_ops.assess(matches, read_table(spark, data_dir, "adu_base_rents"),
                              regional.latest_mortgage_rate(spark, data_dir))
    deals = scoring.top_deals(assessed, top_n=top_n)
    return deals.select("rank", *KEY, "mls_id", "city", "price", "predicted_price",
                        "value_score", "composite_score", "adu_likely", "estimated_adu_rent",
                        "estimated_mortgage", "net_monthly_cost")


def deals_from_snapshot(spark: SparkSession, data_dir: str, snap: DataFrame,
                        top_n: int = 15) -> DataFrame:
    """Top deals for a listing snapshot, scored with the saved model.

    The whole snapshot is prepared and every active target listing scored,
    because scores depend on the whole population.
    """
    prep = prep_ops.prepare_listings(
        snap, regional.price_index_features(spark, data_dir),
        regional.permit_features(spark, data_dir), regional.zip_income_table(spark, data_dir),
        read_table(spark, data_dir, "city_counties"))
    targets = crit.BuyerCriteria().target_cities
    pop = prep.filter(~F.col("sold") & F.col("city").isin(list(targets)))
    pred = predict(spark, data_dir, pop).withColumnRenamed("predicted_price", "model_price").drop(
        "raw_prediction", "_zip5", "adu_structural_score")
    scored = scoring.score_population(pred, pred_col="model_price")
    assessed = adu_ops.assess(crit.apply_criteria(scored),
                              read_table(spark, data_dir, "adu_base_rents"),
                              regional.latest_mortgage_rate(spark, data_dir))
    return scoring.top_deals(assessed, top_n=top_n).select(
        "rank", *KEY, "mls_id", "city", "price", "predicted_price", "value_score",
        "composite_score", "adu_likely", "estimated_adu_rent", "estimated_mortgage",
        "net_monthly_cost")


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives the saved valuation model, whichever candidate won."""
    return ops.model_importance(bundle(spark, data_dir), spark)


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, the error of a ridge valuation that knows earlier sales only."""
    return backtest.valuation_backtest(training_frame(spark, data_dir), SETTINGS)


def price_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model's price moves with living area and with local income."""
    return backtest.price_response_curves(bundle(spark, data_dir), training_frame(spark, data_dir))
