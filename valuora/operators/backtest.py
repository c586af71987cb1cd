"""How the valuation would have done: past sales predicted from earlier ones, and price curves."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuora.functions.stats import summary
from valuora.operators import model as ops
from valuora.operators.scoring import discount_band

MIN_EARLIER_SALES = 30
DAYS = "feat_days_since_sale"
CURVE_FEATURES = ("sqft", "feat_median_income")
CURVE_POINTS = 20


def valuation_backtest(train: DataFrame, settings: ops.ModelSettings = ops.ModelSettings(),
                       min_earlier: int = MIN_EARLIER_SALES) -> DataFrame:
    """Per quarter, the ridge valuation fitted on earlier sales and tested on its own.

    A sale takes part in the fits of all later quarters. Its age differs between
    them by a constant, which the intercept takes up, and its weight by a factor, which
    scaling the weights to a mean of 1 takes out. So sums per quarter serve every fit.
    """
    sold = train.filter(F.col("sold") & F.col("sold_date").isNotNull()).withColumn(
        "quarter", F.trunc("sold_date", "quarter"))
    counts = sorted((r.quarter, r["count"]) for r in sold.groupBy("quarter").count().collect())
    earlier = np.cumsum([0, *(n for _, n in counts)]).tolist()
    tested = {k: quarter for k, (quarter, _) in enumerate(counts) if earlier[k] >= min_earlier}
    quarters = train.sparkSession.createDataFrame(list(tested.items()), "fit int, quarter date")
    columns = ["quarter", "n_train", "n_test", "median_pct_error", "median_abs_pct_error", "within_10"]
    if not tested:
        return quarters.select("quarter", *(F.lit(0).cast("long").alias(c) for c in columns[1:3]),
                               *(F.lit(0.0).alias(c) for c in columns[3:]))

    newest = max(tested.values())
    day = F.datediff(F.lit(newest), F.col("sold_date"))  # at the last tested quarter's first day
    fits = F.array_compact(F.array(*(F.when(F.col("quarter") < F.lit(q), F.lit(k)) for k, q in tested.items())))
    aged = sold.withColumns({DAYS: day, "weight": F.exp(-math.log(2.0) * day / ops.HALF_LIFE_DAYS)})
    data = ops.training_rows(aged, fits, weighted=True)
    data.mean_weight_one = True
    models = ops.fit_models("ridge", data, settings)

    # A tested sale is 0 days old on its quarter's first day.
    as_new = sold.join(F.broadcast(quarters), "quarter").withColumn(
        DAYS, F.datediff(F.lit(newest), F.col("quarter")))
    cases = aged.select("label", "price", *ops.inputs(aged), F.explode(fits).alias("fit"), F.lit(True).alias("trains"))
    cases = cases.unionByName(as_new.select("label", "price", *ops.inputs(as_new), "fit", F.lit(False).alias("trains")))
    output = ops.prediction(train.sparkSession, models)("fit", "numbers", "city", "zip")
    scored = ops.materialize(cases.select("fit", "trains", "label", "price", output.alias("output")), "backtest")
    fitted = scored.filter("trains").groupBy("fit").agg(
        F.count("*").alias("n_train"), F.avg(F.exp(F.col("label") - F.col("output"))).alias("smearing"))
    error = 100.0 * (F.exp("output") * F.col("smearing") - F.col("price")) / F.col("price")
    errors = scored.filter("not trains").join(F.broadcast(fitted), "fit").withColumn("error", error)
    found = summary(errors, [F.count("*").alias("n_test"), F.first("n_train").alias("n_train"),
                             (100.0 * F.count_if(F.abs("error") <= 10) / F.count("*")).alias("within_10")],
                    {"median_pct_error": ("error", 0.5), "median_abs_pct_error": (F.abs("error"), 0.5)}, ["fit"])
    return found.join(F.broadcast(quarters), "fit").select(columns)


def price_response_curves(bundle: ops.Bundle, train: DataFrame, features=CURVE_FEATURES,
                          points: int = CURVE_POINTS) -> DataFrame:
    """The saved model's price over one feature's usual range, all else at its median.

    The range goes from the 5th to the 95th percentile of ``train``; missing
    values, and incomes of 0, which stand for no match, are left out.
    """
    spec = bundle.spec
    usual = lambda f: F.when(F.col(f) != 0, F.col(f)) if f == "feat_median_income" else F.col(f)
    ends = summary(train, [F.count("*").alias("n")], {
        f"{f}_{end}": (usual(f), share) for f in features for end, share in (("low", 0.05), ("high", 0.95))})
    ranges = ends.select(F.explode(F.array(*(F.struct(
        F.lit(f).alias("feature"), F.col(f"{f}_low").alias("low"), F.col(f"{f}_high").alias("high"))
        for f in features))).alias("of")).select("of.*")
    grid = ranges.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn(
        "value", F.col("low") + (F.col("high") - F.col("low")) * (F.col("point") - 1) / (points - 1))
    typical = {name: F.when(F.col("feature") == name, F.col("value")).otherwise(F.lit(median or 0.0))
               for name, kind, median in zip(spec.names, spec.kinds, spec.medians) if kind == "num"}
    # An indicator's median is 1 where most homes are in one place.
    places = {column: F.lit(next((value for k, value, median in zip(spec.kinds, spec.values, spec.medians)
                                  if k == kind and median == 1.0), None)).cast("string")
              for column, kind in (("city", "city"), ("_zip5", "zip"))}
    homes = grid.select(F.struct("feature", F.col("point").cast("int").alias("point"), "value").alias("of"),
                        *(column.alias(name) for name, column in {**typical, **places}.items()))
    predicted = ops.predict_raw(bundle.model, homes)
    return predicted.filter("of.value is not null").select(
        "of.*", (F.exp("raw_prediction") * F.lit(bundle.metadata["smearing"])).alias("predicted_price"))


def deal_backtest(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per quarter and discount band, how many listings on offer sold later, and for how much.

    ``runs`` has what each quarter's scoring said (quarter, mls_id, price, predicted_price,
    pct_below_market), ``lines`` all typed listing lines. A listing is on offer in a quarter with a
    line that shows it unsold and, up to then, none that shows it sold.
    """
    sold = F.col("sold")
    listings = lines.where("mls_id is not null").groupBy("mls_id").agg(
        F.min(F.when(sold, F.col("exported_at"))).alias("sold_from"),
        F.min(F.when(sold & F.col("price").isNotNull(), F.struct(
            "exported_at", "source_path", "line_no", "price"))).alias("sale"),
        F.collect_set(F.when(~sold, F.trunc("exported_at", "quarter"))).alias("offered"))
    unsold = F.col("sold_from").isNull() | (F.to_date("sold_from") >= F.add_months("quarter", 3))
    offers = runs.join(listings, "mls_id").where(F.array_contains("offered", F.col("quarter")) & unsold)
    gain = lambda c: 100 * F.try_divide(F.col("sale.price") - F.col(c), F.col(c))
    rows = offers.select("quarter", discount_band(F.col("pct_below_market")).alias("band"), F.col("sale.price").alias("paid"),
                         gain("price").alias("asking"), gain("predicted_price").alias("predicted"))
    return summary(rows, [F.count("*").alias("n_listings"), F.count("paid").alias("n_sold")],
                   {"vs_asking": ("asking", 0.5), "vs_predicted": ("predicted", 0.5)}, ["quarter", "band"])
