"""Hedonic valuation models with Spark ML.

Rows keep their identity (``source_path``, ``line_no``) through every step;
features are built as column expressions on the same row, never matched by
position. Splits and folds come from a seeded hash of the row key ranked by
the distributed ranker, so the same seed gives the same split however the
data is partitioned.

Feature statistics (medians for filling, means and deviations for
scaling) are one small row per feature: they are computed by Spark
aggregates and held on the driver as a ``FeatureSpec``, whose size depends
on the number of features, never on the number of listings.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.functions.stats import quantile
from valuora.operators import ridge
from valuora.operators.adu import structural_score
from valuora.operators.prepare import ALL_FEATURES
from valuora.operators.ranking import rank_rows
from valuora.operators.ridge import RidgeModel
from valuora.operators.trees import TreeModel, TreeSettings, fit_trees
from valuora.session import materialize, path_exists

KEY = ["source_path", "line_no"]
BASE_FEATURES = ["beds", "baths", "sqft", "lot_sqft", "hoa_monthly", "days_on_market",
                 "latitude", "longitude", "adu_structural_score", *ALL_FEATURES]
CANDIDATES = ("ridge", "forest", "boosted")
SEED = 42
MIN_SOLD_ROWS = 500
MAX_TRAIN_PRICE = 1_200_000.0
HALF_LIFE_DAYS = 180.0
HOLDOUT_SHARE = 0.15
QUINTILES = (0.2, 0.4, 0.6, 0.8)
N_FOLDS = 5
RIDGE_ALPHA = 10.0
# Layout version of a saved bundle.
BUNDLE_FORMAT = "bundle-2"


@dataclass(frozen=True)
class ModelSettings:
    ridge_alpha: float = RIDGE_ALPHA
    forest: TreeSettings = TreeSettings(trees=300, max_depth=12, min_rows=3, seed=SEED)
    boosted: TreeSettings = TreeSettings(trees=400, max_depth=6, learning_rate=0.05, row_sampling=0.8,
                                         feature_sampling=0.8, seed=SEED)


def key_hash(seed: int, *salt) -> Column:
    """A seeded 64-bit hash of the row key (deterministic across runs)."""
    return F.xxhash64(F.lit(seed), *[F.lit(s) for s in salt], *[F.col(k) for k in KEY])


# ---------------------------------------------------------------- rows


def model_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows with the layout score and 5-digit ZIP the model uses."""
    return prepared.withColumns({
        "adu_structural_score": structural_score(F.col("beds"), F.col("baths"), F.col("sqft")),
        "_zip5": F.substring(F.col("zip_code"), 1, 5),
    })


def training_set(prepared: DataFrame, min_sold: int = MIN_SOLD_ROWS,
                 max_price: float | None = MAX_TRAIN_PRICE) -> DataFrame:
    """Rows a model trains on, with log-price label and recency weight.

    Sold rows when there are at least ``min_sold`` of them, else every row
    ('mixed'). The weight halves every 180 days since sale and is divided by
    its mean over the kept rows.
    """
    counts = prepared.agg(F.count_if(F.col("sold")).alias("_n_sold"))
    mode = F.when(F.col("_n_sold") >= min_sold, F.lit("sold")).otherwise(F.lit("mixed"))
    rows = prepared.crossJoin(F.broadcast(counts)).withColumn("mode", mode).filter(
        (F.col("mode") == "mixed") | F.col("sold"))
    cond = F.col("sqft").isNotNull() & (F.col("sqft") > 200)
    if max_price is not None:
        cond = cond & (F.col("price") <= max_price)
    kept = rows.filter(cond).drop("_n_sold").withColumns({
        "label": F.log(F.col("price")),
        "_raw_w": F.exp(-F.lit(math.log(2.0)) * F.col("feat_days_since_sale") / HALF_LIFE_DAYS),
    })
    mean_w = kept.agg(F.avg("_raw_w").alias("_mean_w"))
    return (kept.crossJoin(F.broadcast(mean_w))
            .withColumn("weight", F.col("_raw_w") / F.col("_mean_w"))
            .drop("_raw_w", "_mean_w"))


def _largest_remainder(counts: DataFrame, share: float, group: str) -> DataFrame:
    """Per-group quotas summing to ceil(share * n), each within 1 of share * n_g."""
    total = counts.agg(F.sum("_n").alias("_total"))
    q = counts.crossJoin(F.broadcast(total)).withColumns({
        "_exact": F.col("_n") * share,
    }).withColumns({"_base": F.floor("_exact").cast("long"),
                    "_frac": F.col("_exact") - F.floor("_exact")})
    base_sum = q.agg(F.sum("_base").alias("_base_sum"))
    # One row per group: the window orders the few strata, not the rows.
    order = Window.orderBy(F.col("_frac").desc(), F.col(group).asc())
    return (q.crossJoin(F.broadcast(base_sum))
            .withColumn("_pos", F.row_number().over(order))
            .withColumn("_extra", F.col("_pos") <= (
                F.ceil(F.col("_total") * share - 1e-9) - F.col("_base_sum")))
            .select(group, (F.col("_base") + F.col("_extra").cast("long")).alias("_quota")))


def stratified_holdout(train: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    """Price-quintile strata and a seeded holdout of about ``share`` per stratum."""
    edges = train.agg(F.array_sort(F.array_distinct(
        F.percentile(F.col("price"), F.array(*[F.lit(p) for p in QUINTILES])))).alias("_e"))
    strat = (train.crossJoin(F.broadcast(edges))
             .withColumn("stratum", (F.size(F.filter("_e", lambda e: e < F.col("price"))) + 1)
                         .cast("int"))
             .withColumn("_h", key_hash(seed, "holdout")).drop("_e"))
    ranked = rank_rows(strat, [F.col("_h").asc(), F.col("source_path").asc(),
                               F.col("line_no").asc()], "_r", group_cols=["stratum"])
    quotas = _largest_remainder(strat.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n")),
                                share, "stratum")
    return (ranked.join(F.broadcast(quotas), "stratum")
            .withColumn("is_holdout", F.col("_r") <= F.col("_quota"))
            .drop("_h", "_r", "_quota"))


def assign_folds(rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED,
                 salt: str = "folds") -> DataFrame:
    """Fold number 0..n_folds-1 by seeded hash rank; fold sizes differ by at most 1."""
    hashed = rows.withColumn("_h", key_hash(seed, salt))
    ranked = rank_rows(hashed, [F.col("_h").asc(), F.col("source_path").asc(),
                                F.col("line_no").asc()], "_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % n_folds).cast("int")).drop("_h", "_r")


# ---------------------------------------------------------------- features


@dataclass
class FeatureSpec:
    """Feature order and the statistics used to fill and scale them."""

    names: list[str]
    kinds: list[str]          # 'num', 'city' or 'zip'
    values: list[str | None]  # category value for indicators
    medians: list[float | None]
    means: list[float | None]
    stds: list[float | None]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, n, m, mu, s) for i, (n, m, mu, s)
                in enumerate(zip(self.names, self.medians, self.means, self.stds))]
        return spark.createDataFrame(
            rows, "position int, feature string, median double, mean double, stddev_pop double")


def feature_spec(rows: DataFrame) -> FeatureSpec:
    """Compute feature order and statistics over training rows.

    Medians of the numeric features, then their means and deviations after
    filling, and one grouped count per indicator column (city, ZIP), which
    gives both the indicator values and how often each occurs. Only one row
    per city and ZIP (bounded by geography) and per-feature numbers reach the
    driver; the width of no aggregate grows with the number of places.
    """
    def value_counts(col: str) -> list[tuple[str, int]]:
        return sorted((r[0], r[1]) for r in rows.filter(F.col(col).isNotNull())
                      .groupBy(col).count().collect())

    city_counts = value_counts("city")
    zip_counts = value_counts("_zip5")
    present = set(rows.columns)

    def value(f: str) -> Column:
        # A feature absent from the input is the constant 0, as at prediction.
        return F.col(f).cast("double") if f in present else F.lit(0.0)

    med_row = rows.agg(*[quantile(value(f), 0.5).alias(f) for f in BASE_FEATURES]).collect()[0]
    medians = [med_row[f] for f in BASE_FEATURES]
    filled = [F.coalesce(value(f), F.lit(m)) if m is not None else value(f)
              for f, m in zip(BASE_FEATURES, medians)]
    mom = rows.agg(F.count(F.lit(1)).alias("n"),
                   *[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                   *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).collect()[0]
    total = mom["n"]

    names, kinds, values = list(BASE_FEATURES), ["num"] * len(BASE_FEATURES), [None] * len(BASE_FEATURES)
    means = [mom[f"m{i}"] for i in range(len(BASE_FEATURES))]
    stds = [mom[f"s{i}"] for i in range(len(BASE_FEATURES))]

    def indicator(k: int) -> tuple[float, float, float]:
        h = (total - 1) / 2.0
        lo, hi = math.floor(h), math.ceil(h)
        v_lo = 1.0 if lo >= total - k else 0.0
        v_hi = 1.0 if hi >= total - k else 0.0
        p = k / total
        return v_lo + (h - lo) * (v_hi - v_lo), p, math.sqrt(p * (1 - p))

    for prefix, kind, vals in (("city_", "city", city_counts), ("zip_", "zip", zip_counts)):
        for v, k in vals:
            med, p, sd = indicator(k)
            names.append(prefix + v)
            kinds.append(kind)
            values.append(v)
            medians.append(med)
            means.append(p)
            stds.append(sd)
    return FeatureSpec(names, kinds, values, medians, means, stds)


# ---------------------------------------------------------------- fitting


Model = RidgeModel | TreeModel


def inputs(df: DataFrame) -> list[Column]:
    """What models read of a row: its numbers, NaN where missing, its city and its ZIP code.

    Columns that ``df`` lacks count as 0, as no city and as no ZIP code.
    """
    present = set(df.columns)
    numbers = F.array(*(F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) if f in present else F.lit(0.0)
                        for f in BASE_FEATURES))
    place = lambda c: F.col(c) if c in present else F.lit(None).cast("string")
    return [numbers.alias("numbers"), place("city").alias("city"), place("_zip5").alias("zip")]


@dataclass
class TrainingRows:
    """Rows of several overlapping fits: ``fits`` lists the fits that a row takes part in.

    With ``mean_weight_one``, each ridge fit scales its weights to a mean of 1.
    """

    rows: DataFrame
    places: list[list[str]]
    fills: dict[int, np.ndarray]
    mean_weight_one: bool = False

    def each(self) -> DataFrame:
        """One row per row and fit."""
        return self.rows.withColumn("fit", F.explode("fits")).drop("fits")


def training_rows(df: DataFrame, fits: Column | None = None, weighted: bool = False,
                  label: str = "label") -> TrainingRows:
    """Model inputs of ``df`` for the given fits, by default a single one, number 0.

    Only places and medians reach the driver: a row per place, and one per fit.
    """
    fits = F.array(F.lit(0)) if fits is None else fits
    rows = materialize(df.select(
        fits.alias("fits"), *inputs(df), F.col(label).cast("double").alias("label"),
        (F.col("weight") if weighted else F.lit(1.0)).alias("weight"), key_hash(SEED).alias("key")), "model-rows")
    places = [sorted(r[0] for r in rows.select(c).where(F.col(c).isNotNull()).distinct().collect())
              for c in ("city", "zip")]
    medians = rows.withColumn("fit", F.explode("fits")).groupBy("fit").agg(*(
        quantile(F.nanvl(F.col("numbers")[k], F.lit(None)), 0.5) for k in range(len(BASE_FEATURES)))).collect()
    return TrainingRows(rows, places, {r[0]: np.array([0.0 if m is None else m for m in r[1:]]) for r in medians})


def fit_models(candidate: str, data: TrainingRows, settings: ModelSettings = ModelSettings()) -> dict[int, Model]:
    """One model per fit of ``data``, all of them from the same passes over the rows."""
    if candidate in ("forest", "boosted"):
        return fit_trees(data.each(), data.places, data.fills, getattr(settings, candidate))
    if candidate != "ridge":
        raise ValueError(f"unknown candidate {candidate!r}")
    centre = np.mean(list(data.fills.values()), axis=0)
    label_centre = data.rows.agg(F.avg("label")).first()[0]
    cells = data.rows.withColumn("cell", F.array_join("fits", ","))

    def sums(rows: DataFrame) -> dict[int, ridge.Sums]:
        of_fit: dict[int, ridge.Sums] = {}
        for cell, part in ridge.sums_by_cell(rows, data.places, centre, label_centre).items():
            for fit in map(int, filter(None, cell.split(","))):
                of_fit[fit] = of_fit[fit] + part if fit in of_fit else part
        return of_fit

    def solved(of_fit: dict[int, ridge.Sums], scales: dict[int, np.ndarray]) -> dict[int, RidgeModel]:
        return {fit: ridge.solve(part, data.places, centre, label_centre, data.fills[fit],
                                 settings.ridge_alpha, scales.get(fit)) for fit, part in of_fit.items()}

    # Features are standardized without weights.
    counted = sums(cells.withColumn("weight", F.lit(1.0)))
    plain = solved(counted, {})
    if data.rows.where("weight <> 1").isEmpty():
        return plain
    weighted = sums(cells)
    if data.mean_weight_one:
        weighted = {fit: part.times(counted[fit].total / part.total) for fit, part in weighted.items()}
    return solved(weighted, {fit: model.scales for fit, model in plain.items()})


def fit_candidate(candidate: str, rows: DataFrame, weighted: bool,
                  settings: ModelSettings = ModelSettings(), label: str = "label") -> Model:
    """Fit one candidate on ``rows``, which have the label and a weight."""
    return fit_models(candidate, training_rows(rows, weighted=weighted, label=label), settings)[0]


def prediction(spark: SparkSession, models: dict[int, Model]) -> Callable[..., Column]:
    """A function of (fit, numbers, city, zip): what the fit's model says of the row."""
    shared = spark.sparkContext.broadcast({fit: (type(m), m.to_bytes()) for fit, m in models.items()})
    loaded: dict[int, Model] = {}

    @F.pandas_udf("double")
    def predict(fit: pd.Series, numbers: pd.Series, city: pd.Series, code: pd.Series) -> pd.Series:
        out = np.zeros(len(fit))
        for name in fit.unique().tolist():
            if name not in loaded:
                kind, data = shared.value[name]
                loaded[name] = kind.from_bytes(data)
            rows = (fit == name).to_numpy()
            out[rows] = loaded[name].predict(np.stack(numbers[rows].to_list()),
                                             [city[rows].tolist(), code[rows].tolist()])
        return pd.Series(out)

    return predict


def predict_raw(model: Model, rows: DataFrame, out_col: str = "raw_prediction") -> DataFrame:
    """Model output for each row (log price for log-target models)."""
    return rows.withColumn(out_col, prediction(rows.sparkSession, {0: model})(F.lit(0), *inputs(rows)))


def holdout_fit_report(candidate: str, train: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fit on the training part (weighted), report log RMSE on the holdout."""
    fit_rows = train.filter(~F.col("is_holdout"))
    pred = predict_raw(fit_candidate(candidate, fit_rows, True, settings), train.filter(F.col("is_holdout")))
    base = pred.crossJoin(F.broadcast(fit_rows.agg(F.avg("label").alias("_mu"))))
    err, base_err = F.col("raw_prediction") - F.col("label"), F.col("_mu") - F.col("label")
    out = base.agg(F.sqrt(F.avg(err * err)).alias("holdout_rmse_log"),
                   F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse_log"),
                   F.count(F.lit(1)).alias("n_holdout"))
    n_train = fit_rows.agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(out).select("n_train", "n_holdout", "holdout_rmse_log",
                                         "baseline_rmse_log")


def cross_validate(part: DataFrame, candidates=CANDIDATES, settings: ModelSettings = ModelSettings(),
                   n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Unweighted k-fold comparison of the candidates in log space.

    Statistics and model are refitted on the other folds of each fold. A
    candidate's models for all folds are fitted together.
    """
    spark = part.sparkSession
    folded = materialize(assign_folds(part, n_folds, seed), "folds")
    data = training_rows(folded, F.array_remove(F.array(*(F.lit(k) for k in range(n_folds))), F.col("fold")))
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        models = dict(zip(candidates, pool.map(lambda c: fit_models(c, data, settings), candidates), strict=True))
    row = inputs(folded)
    scored = folded.select("fold", "label", *(prediction(spark, models[c])(F.col("fold"), *row).alias(c)
                                              for c in candidates))
    errors = scored.select("fold", "label", F.explode(F.create_map(
        *(x for c in candidates for x in (F.lit(c), F.col(c) - F.col("label"))))).alias("candidate", "error"))
    per_fold = errors.groupBy("candidate", "fold").agg(
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs(F.col("error")) / F.abs(F.col("label")) * 100.0).alias("mape"))
    med_price = part.agg(quantile("price", 0.5).alias("_med"))
    return (per_fold.groupBy("candidate")
            .agg(F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
                 F.avg("mae").alias("mae_mean"), F.avg("mape").alias("mape_mean"))
            .crossJoin(F.broadcast(med_price))
            .withColumn("rmse_dollars", (F.exp("rmse_mean") - 1) * F.col("_med"))
            .drop("_med"))


# ---------------------------------------------------------------- bundle


MODEL_CLASSES = {"ridge": RidgeModel, "forest": TreeModel, "boosted": TreeModel}


@dataclass
class Bundle:
    """A trained model with everything needed to predict and explain it.

    Each save writes a version of its own and only then adds its name to the
    ``current`` table, in one file. A save that stops halfway thus leaves the
    earlier version in use.
    """

    candidate: str
    model: Model
    spec: FeatureSpec
    metadata: dict
    path: str | None = None

    def save(self, path: str, holdout: DataFrame, calibration: DataFrame) -> None:
        spark = holdout.sparkSession
        version = f"{path}/versions/{uuid.uuid4().hex}"
        holdout.write.parquet(f"{version}/holdout")
        calibration.write.parquet(f"{version}/calibration")
        meta = json.dumps(dict(self.metadata, candidate=self.candidate, spec=self.spec.to_json()))
        spark.createDataFrame([(meta, self.model.to_bytes())], "meta string, model binary").coalesce(
            1).write.parquet(f"{version}/model")
        spark.range(1).select(F.current_timestamp().alias("saved_at"), F.lit(version).alias("version")).coalesce(
            1).write.mode("append").parquet(f"{path}/current")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/current/_SUCCESS")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        version = spark.read.parquet(f"{path}/current").orderBy(F.desc("saved_at"), "version").first()["version"]
        saved = spark.read.parquet(f"{version}/model").first()
        meta = json.loads(saved["meta"])
        candidate = meta.pop("candidate")
        spec = FeatureSpec.from_json(meta.pop("spec"))
        return Bundle(candidate, MODEL_CLASSES[candidate].from_bytes(saved["model"]), spec, meta, version)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The saved ``holdout`` or ``calibration`` rows."""
        return spark.read.parquet(f"{self.path}/{name}")


def calibration_table(pred: DataFrame, min_city_rows: int = 5) -> DataFrame:
    """Median actual over smeared prediction, overall and per city."""
    from valuora.operators.diagnostics import calibration_factors
    return calibration_factors(pred.withColumnRenamed("smeared", "pred"), min_city_rows)


def dollar_metrics(pred: DataFrame, actual: str = "price", predicted: str = "pred") -> DataFrame:
    """RMSE, MAE, R^2 (population variance), MAPE and hit rates in dollars."""
    err = F.col(predicted) - F.col(actual)
    ape = F.abs(err) / F.col(actual) * 100.0
    n = F.count(F.lit(1))
    return pred.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        (1 - F.try_divide(F.avg(err * err), F.var_pop(actual))).alias("r2"),
        F.avg(ape).alias("mape"),
        *[(100.0 * F.count_if(ape <= t) / n).alias(f"within_{t}") for t in (10, 20, 30)])


def apply_calibration(pred: DataFrame, calibration: DataFrame, smearing: float,
                      raw_col: str = "raw_prediction", tolerance: float = 0.005) -> DataFrame:
    """predicted_price = exp(raw) * smearing * factor.

    The factor is the city's when any city factors exist and the city has
    one, else the global one; with no city factors at all, the global factor
    applies only when it differs from 1 by more than ``tolerance``.
    """
    cities = calibration.filter(F.col("level") == "city").select(
        F.col("city").alias("_cal_city"), F.col("factor").alias("_city_f"))
    glob = calibration.filter(F.col("level") == "overall").select(F.col("factor").alias("_glob"))
    n_cities = cities.agg(F.count(F.lit(1)).alias("_n_city"))
    joined = (pred.join(cities, F.col("city") == F.col("_cal_city"), "left")
              .crossJoin(F.broadcast(glob)).crossJoin(F.broadcast(n_cities)))
    factor = F.when(F.col("_n_city") > 0, F.coalesce("_city_f", "_glob")).otherwise(
        F.when(F.abs(F.col("_glob") - 1) > tolerance, F.col("_glob")).otherwise(1.0))
    return joined.withColumn(
        "predicted_price", F.exp(F.col(raw_col)) * F.lit(smearing) * F.coalesce(factor, F.lit(1.0))
    ).drop("_cal_city", "_city_f", "_glob", "_n_city")


def train_bundle(train: DataFrame, cv: DataFrame, settings: ModelSettings = ModelSettings()):
    """Refit the best CV candidate with weights and measure it on the holdout.

    Returns (bundle, holdout rows with all their features, calibration table).
    """
    best = cv.orderBy("rmse_mean", "candidate").first()["candidate"]
    fit_rows = train.filter(~F.col("is_holdout"))
    model = fit_candidate(best, fit_rows, True, settings)
    train_pred = predict_raw(model, fit_rows)
    smearing = train_pred.agg(F.avg(F.exp(F.col("label") - F.col("raw_prediction")))).first()[0]
    # Medians pass over the rows several times; written once, they are not predicted again each time.
    hold = materialize(predict_raw(model, train.filter(F.col("is_holdout"))), "holdout")
    smeared = hold.withColumn("smeared", F.exp("raw_prediction") * F.lit(smearing))
    metrics = dollar_metrics(smeared, predicted="smeared").first().asDict()
    calib = calibration_table(smeared.select("city", "price", "smeared"))
    counts = train.agg(F.count_if(~F.col("is_holdout")).alias("n_train"),
                       F.count_if(F.col("is_holdout")).alias("n_holdout"),
                       F.first("mode").alias("mode")).first()
    med_price = fit_rows.agg(quantile("price", 0.5)).first()[0]
    meta = {"model": best, "mode": counts["mode"], "n_train": counts["n_train"],
            "n_holdout": counts["n_holdout"], "smearing": smearing, **metrics,
            "median_train_price": med_price, "log_target": True}
    return Bundle(best, model, feature_spec(fit_rows), meta), hold, calib


def metadata_frame(spark: SparkSession, meta: dict) -> DataFrame:
    cols = [("model", "string"), ("mode", "string"), ("n_train", "bigint"),
            ("n_holdout", "bigint"), ("smearing", "double"), ("rmse", "double"),
            ("mae", "double"), ("r2", "double"), ("mape", "double"), ("within_10", "double"),
            ("within_20", "double"), ("within_30", "double"), ("median_train_price", "double")]
    schema = ", ".join(f"{c} {t}" for c, t in cols)
    row = tuple(int(meta[c]) if t == "bigint" else meta[c] for c, t in cols)
    return spark.createDataFrame([row], schema)


# ---------------------------------------------------------------- explanation


def ridge_coefficients(model: RidgeModel, spec: FeatureSpec, spark: SparkSession) -> DataFrame:
    """Coefficients of the standardized features, and the prediction at their means."""
    means = np.array([m or 0.0 for m in spec.means])
    rows = list(zip(spec.names, model.importances().tolist(), strict=True))
    return spark.createDataFrame([*rows, ("(intercept)", float(model.intercept + model.weights @ means))],
                                 "feature string, coefficient double")


def feature_category(name: Column) -> Column:
    return (F.when(name.startswith("city_") | name.startswith("zip_")
                   | name.isin("latitude", "longitude"), "location")
            .when(name.contains("zhvi"), "market").when(name.contains("permit"), "demand")
            .when(name.contains("income"), "wealth").otherwise("property"))


def feature_label(name: Column) -> Column:
    return (F.when(name.startswith("city_"),
                   F.concat(F.lit("City: "), F.regexp_replace(F.substring(name, 6, 1 << 20), "_", " ")))
            .when(name.startswith("zip_"), F.concat(F.lit("ZIP "), F.substring(name, 5, 1 << 20)))
            .otherwise(name))


def model_importance(bundle: Bundle, spark: SparkSession) -> DataFrame:
    """Every feature of a saved model with its importance.

    For trees that is the share in the reduction of error, for ridge the size of
    the standardized coefficient.
    """
    linear = bundle.candidate == "ridge"
    weights = bundle.model.importances()
    rows = sorted(((name, abs(float(w)), float(w) if linear else None)
                   for name, w in zip(bundle.spec.names, weights, strict=True)),
                  key=lambda row: (-row[1], row[0]))
    ranked = spark.createDataFrame(
        [(name, bundle.candidate, rank, size, signed) for rank, (name, size, signed) in enumerate(rows, 1)],
        "feature string, model string, rank int, importance double, coefficient double")
    return ranked.select("*", feature_category(F.col("feature")).alias("category"),
                         feature_label(F.col("feature")).alias("label"))


def _partner_pairs(base: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Each holdout row paired with a seeded random partner, per repeat.

    Two seeded hash orders are ranked within each repeat; the row at rank r
    of the first order takes the inputs of the row at rank r of the second,
    which is a permutation of the rows built from two joins on rank.
    """
    reps = base.sparkSession.range(repeats).withColumnRenamed("id", "repeat")
    both = base.crossJoin(F.broadcast(reps))
    order = [F.col("_h").asc(), F.col("source_path").asc(), F.col("line_no").asc()]

    def ranked(s: int) -> DataFrame:
        h = F.xxhash64(F.lit(s), F.col("repeat"), *[F.col(k) for k in KEY])
        return rank_rows(both.withColumn("_h", h), order, "_pos", group_cols=["repeat"]).drop("_h")

    partner = ranked(seed + 1).select("repeat", "_pos", *(F.col(c).alias(f"other_{c}") for c in ("numbers", "city", "zip")))
    return ranked(seed).join(partner, ["repeat", "_pos"])


def permutation_importance(model: Model, names: list[str], holdout: DataFrame, repeats: int = 10,
                           seed: int = SEED, top_n: int = 20) -> DataFrame:
    """Mean and deviation of the fall in holdout R^2 when a feature is shuffled.

    R^2 is in the model's log space. A task takes a row and its partner and
    sums the error for every feature taken from the partner, so no variant of a
    row is ever a row itself. Models look again only at what depends on the
    feature. A feature without weight changes no prediction: its importance is 0.
    """
    spark = holdout.sparkSession
    base = predict_raw(model, holdout, "_p0").select(*KEY, "label", "_p0", *inputs(holdout))
    used = [k for k, weight in enumerate(model.importances().tolist()) if weight != 0.0]
    shared = spark.sparkContext.broadcast((type(model), model.to_bytes()))

    def errors(batches):
        kind, data = shared.value
        held = kind.from_bytes(data)
        for batch in batches:
            repeat, label, fitted = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            own, other = ((np.array(batch.column(k).to_pylist(), float).reshape(len(label), -1),
                           [batch.column(k + 1).to_pylist(), batch.column(k + 2).to_pylist()]) for k in (3, 6))
            rounds, at = np.unique(repeat, return_inverse=True)
            for feature, change in zip(used, held.changes(own, other, used), strict=True):
                gained = (fitted + change - label) ** 2 - (fitted - label) ** 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rounds), feature)), pa.array(rounds),
                     pa.array(np.bincount(at, gained, len(rounds)))], names=["feature", "repeat", "gained"])

    columns = ["repeat", "label", "_p0", "numbers", "city", "zip", "other_numbers", "other_city", "other_zip"]
    gained = (_partner_pairs(base, repeats, seed).select(columns)
              .mapInArrow(errors, "feature long, repeat long, gained double"))
    stats = base.agg((F.var_pop("label") * F.count("*")).alias("spread"))
    falls = gained.groupBy("feature", "repeat").agg(F.sum("gained").alias("gained")).crossJoin(
        F.broadcast(stats)).withColumn("fall", F.try_divide("gained", "spread"))
    summary = falls.groupBy("feature").agg(F.avg("fall").alias("importance"), F.stddev_pop("fall").alias("std"))
    named = spark.createDataFrame(list(enumerate(names)), "position long, name string")
    return (named.join(summary, F.col("position") == F.col("feature"), "left")
            .select(F.col("name").alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance"),
                    F.coalesce("std", F.lit(0.0)).alias("std"))
            .orderBy(F.desc("importance"), "feature").limit(top_n))


def learning_curve(train: DataFrame, candidate: str, settings: ModelSettings = ModelSettings(),
                   n_folds: int = N_FOLDS, sizes: int = 8, seed: int = SEED) -> DataFrame:
    """Training and validation log RMSE as the training subset grows.

    Rows are in a seeded order and dealt to the folds in turn. A subset is
    the beginning of that order without the fold that is held out, so subsets are
    nested. The models of all folds and sizes are fitted together.
    """
    spark = train.sparkSession
    hashed = train.withColumn("_h", key_hash(seed, "curve-folds"))
    ranked = materialize(rank_rows(hashed, [F.col("_h").asc(), F.col("source_path").asc(),
                                            F.col("line_no").asc()], "_r"), "curve-rows")
    total = ranked.count()
    fractions = [0.1 + i * (0.9 / (sizes - 1)) for i in range(sizes)]
    ranked = ranked.withColumns({
        "fold": ((F.col("_r") - 1) % n_folds).cast("int"),
        "size": sum(((F.col("_r") > math.floor(f * total + 1e-9)).cast("int") for f in fractions), F.lit(0))})
    fits = [(k, s) for k in range(n_folds) for s in range(sizes)]
    trains = lambda k, s: (F.col("fold") != k) & (F.col("size") <= s)
    members = F.array_compact(F.array(*(F.when(trains(k, s), F.lit(i)) for i, (k, s) in enumerate(fits))))
    models = fit_models(candidate, training_rows(ranked, members), settings)
    tests = F.array_compact(F.array(*(F.when(F.col("fold") == k, F.lit(i)) for i, (k, _) in enumerate(fits))))
    cases = ranked.select("label", *inputs(ranked), F.explode(F.concat(
        F.transform(members, lambda i: F.struct(i.alias("fit"), F.lit(True).alias("trains"))),
        F.transform(tests, lambda i: F.struct(i.alias("fit"), F.lit(False).alias("trains"))))).alias("case"))
    error = prediction(spark, models)(F.col("case.fit"), "numbers", "city", "zip") - F.col("label")
    scored = cases.select("case.*", (error * error).alias("squared"))
    per = scored.groupBy("fit").agg(
        F.count_if("trains").cast("double").alias("train_rows"),
        F.sqrt(F.avg(F.when(F.col("trains"), F.col("squared")))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(~F.col("trains"), F.col("squared")))).alias("val_rmse"))
    fraction = F.element_at(F.array(*map(F.lit, fractions)), (F.col("fit") % sizes + 1).cast("int"))
    return per.groupBy(fraction.alias("size_fraction")).agg(
        F.avg("train_rows").alias("train_rows"), F.avg("train_rmse").alias("train_rmse_mean"),
        F.stddev_pop("train_rmse").alias("train_rmse_std"),
        F.avg("val_rmse").alias("val_rmse_mean"), F.stddev_pop("val_rmse").alias("val_rmse_std"))
