"""Valuation model pieces on rows the tests build."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuora.operators import model as ops
from valuora.operators import trees


def training_rows(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        beds = float(rng.integers(2, 6))
        sqft = float(rng.integers(900, 4000))
        city = ["Alpha", "Beta", None][i % 3]
        price = math.exp(11.5 + 0.0003 * sqft + 0.05 * beds + (0.1 if city == "Alpha" else 0)
                         + rng.normal(0, 0.1))
        rows.append((f"p{i % 7}", i, city, f"8300{i % 4}", beds, float(rng.integers(1, 4)), sqft,
                     None if i % 11 == 0 else float(rng.integers(3000, 9000)), price,
                     int(rng.integers(0, 720)), True))
    df = spark.createDataFrame(rows, "source_path string, line_no int, city string, "
                                     "zip_code string, beds double, baths double, sqft double, "
                                     "lot_sqft double, price double, feat_days_since_sale int, "
                                     "sold boolean")
    return df.withColumns({"label": F.log("price"), "_zip5": F.col("zip_code"),
                           "weight": 0.5 + F.col("line_no") % 3})


def standardized(spec, pdf):
    """One column per feature, as its definition says: filled, centred and scaled."""
    numbers = np.stack(pdf["numbers"])
    columns = []
    for k, (name, kind, value) in enumerate(zip(spec.names, spec.kinds, spec.values)):
        column = numbers[:, k] if kind == "num" else (pdf[kind] == value).to_numpy(float)
        column = np.where(np.isnan(column), spec.medians[k] or 0.0, column)
        columns.append((column - (spec.means[k] or 0.0)) / (spec.stds[k] or 1.0))
    return np.stack(columns, axis=1)


def test_recency_weights(spark):
    df = spark.createDataFrame([(i, d, 500000.0, 2000.0, True) for i, d in enumerate([0, 180, 360])],
                               "line_no int, feat_days_since_sale int, price double, sqft double, "
                               "sold boolean").withColumn("source_path", F.lit("p"))
    got = [r.weight for r in ops.training_set(df, min_sold=1).orderBy("line_no").collect()]
    assert got == pytest.approx([12 / 7, 6 / 7, 3 / 7])


def test_ridge_matches_closed_form(spark):
    rows = training_rows(spark)
    spec = ops.feature_spec(rows)
    model = ops.fit_candidate("ridge", rows, True)
    pdf = rows.select("label", "weight", *ops.inputs(rows)).toPandas()
    x = standardized(spec, pdf)
    y, w = pdf["label"].to_numpy(), pdf["weight"].to_numpy()
    xm, ym = (w[:, None] * x).sum(0) / w.sum(), (w * y).sum() / w.sum()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ (w[:, None] * xc) + 10.0 * np.eye(x.shape[1]), xc.T @ (w * yc))
    got = {r.feature: r.coefficient for r in ops.ridge_coefficients(model, spec, spark).collect()}
    assert got.pop("(intercept)") == pytest.approx(ym - xm @ beta, abs=1e-9)
    assert list(got) == spec.names and np.allclose(list(got.values()), beta, atol=1e-9)
    assert model.predict(np.stack(pdf["numbers"]), [pdf["city"].tolist(), pdf["zip"].tolist()]) == pytest.approx(
        ym + (x - xm) @ beta)
    assert spec.names[-6:] == ["city_Alpha", "city_Beta", "zip_83000", "zip_83001", "zip_83002",
                               "zip_83003"]


def test_holdout_counts_and_stability(spark):
    rows = training_rows(spark, n=203)
    a = ops.stratified_holdout(rows).select("source_path", "line_no", "stratum", "is_holdout")
    b = ops.stratified_holdout(rows.repartition(7)).select("source_path", "line_no", "stratum",
                                                          "is_holdout")
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb and len(ra) == 203
    assert sum(r[3] for r in ra) == math.ceil(0.15 * 203)
    for s in {r[2] for r in ra}:
        size = sum(r[2] == s for r in ra)
        held = sum(r[2] == s and r[3] for r in ra)
        assert abs(held - 0.15 * size) <= 1


def test_fold_sizes(spark):
    folds = [r.fold for r in ops.assign_folds(training_rows(spark, n=203)).collect()]
    sizes = [folds.count(k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 203


def test_calibration_rules(spark):
    pred = spark.createDataFrame([("A", 0.0), ("B", 0.0)], "city string, raw_prediction double")
    glob_only = spark.createDataFrame([("overall", None, 1.004)],
                                      "level string, city string, factor double")
    got = [r.predicted_price for r in ops.apply_calibration(pred, glob_only, 1.0).collect()]
    assert got == [1.0, 1.0]
    with_city = spark.createDataFrame([("overall", None, 1.004), ("city", "A", 1.2)],
                                      "level string, city string, factor double")
    got = sorted(r.predicted_price for r in ops.apply_calibration(pred, with_city, 2.0).collect())
    assert got == pytest.approx([2.008, 2.4])


def test_bundle_round_trip(spark):
    rows = training_rows(spark).withColumn("is_holdout", F.col("line_no") % 5 == 0).withColumn(
        "mode", F.lit("sold"))
    cv = spark.createDataFrame([("ridge", 0.1)], "candidate string, rmse_mean double")
    bundle, holdout, calib = ops.train_bundle(rows, cv)
    path = tempfile.mkdtemp(prefix="run-bundle-")
    bundle.save(path, holdout, calib)
    loaded = ops.Bundle.load(spark, path)
    before = ops.predict_raw(bundle.model, rows).select("line_no", "raw_prediction")
    after = ops.predict_raw(loaded.model, rows).select(
        "line_no", F.col("raw_prediction").alias("again"))
    diffs = before.join(after, "line_no").select(F.max(F.abs(F.col("raw_prediction") - F.col("again"))))
    assert diffs.first()[0] <= 1e-9
    assert loaded.metadata["r2"] > 0 and loaded.metadata["model"] == "ridge"
    assert set(rows.columns) <= set(loaded.table(spark, "holdout").columns)
    assert loaded.table(spark, "holdout").count() == 60

    class Unfinished(Exception):
        pass

    class Stops(ops.RidgeModel):
        def to_bytes(self):
            raise Unfinished

    changed = ops.Bundle("ridge", Stops(**vars(bundle.model)), bundle.spec, {**bundle.metadata, "r2": 0.5})
    with pytest.raises(Unfinished):  # the holdout rows are written by then, the model is not
        changed.save(path, holdout.limit(1), calib)
    again = ops.Bundle.load(spark, path)
    assert again.metadata == loaded.metadata and again.table(spark, "holdout").count() == 60
    changed.model = bundle.model
    changed.save(path, holdout, calib)
    assert ops.Bundle.load(spark, path).metadata["r2"] == 0.5


def test_permutation_ignores_unused_feature(spark):
    rows = training_rows(spark).withColumn("is_holdout", F.col("line_no") % 4 == 0).withColumn(
        "mode", F.lit("sold")).withColumn("lot_sqft", F.lit(7000.0))
    cv = spark.createDataFrame([("ridge", 0.1)], "candidate string, rmse_mean double")
    bundle, _, _ = ops.train_bundle(rows, cv)
    holdout = rows.filter("is_holdout")
    imp = {r.feature: r.importance for r in
           ops.permutation_importance(bundle.model, bundle.spec.names, holdout, repeats=3, top_n=200).collect()}
    assert imp["lot_sqft"] == 0.0
    assert imp["sqft"] > 0
    again = {r.feature: r.importance for r in
             ops.permutation_importance(bundle.model, bundle.spec.names, holdout.repartition(5), repeats=3,
                                        top_n=200).collect()}
    assert again == pytest.approx(imp, abs=1e-12)


SMALL = ops.ModelSettings(
    forest=ops.TreeSettings(trees=5, max_depth=4, min_rows=3),
    boosted=ops.TreeSettings(trees=12, max_depth=3, learning_rate=0.3, row_sampling=0.8, feature_sampling=0.8))


@pytest.mark.parametrize("candidate", ops.CANDIDATES)
def test_folds_fitted_together_equal_separate_fits(spark, candidate):
    rows = ops.assign_folds(training_rows(spark, 160), 3)
    errors = []
    for k in range(3):
        model = ops.fit_candidate(candidate, rows.filter(F.col("fold") != k), False, SMALL)
        test = ops.predict_raw(model, rows.filter(F.col("fold") == k))
        errors.append(test.select(F.sqrt(F.avg((F.col("raw_prediction") - F.col("label")) ** 2))).first()[0])
    got = ops.cross_validate(training_rows(spark, 160), (candidate,), SMALL, n_folds=3).first()
    assert got.rmse_mean == pytest.approx(np.mean(errors), rel=1e-6)
    assert got.rmse_std == pytest.approx(np.std(errors), rel=1e-4, abs=1e-9)
    assert got.rmse_mean < 0.25


@pytest.mark.parametrize("candidate", ["forest", "boosted"])
def test_trees_grown_over_many_parts_are_the_same(spark, candidate):
    data = ops.training_rows(ops.assign_folds(training_rows(spark, 200), 2), F.array(F.lit(0), F.col("fold") + 1))
    settings = getattr(SMALL, candidate)
    one = trees.fit_trees(data.each(), data.places, data.fills, settings)
    many = trees.fit_trees(data.each(), data.places, data.fills, settings, part_rows=90)
    assert sorted(one) == sorted(many) == [0, 1, 2]
    rows = data.rows.toPandas()
    numbers, places = np.stack(rows["numbers"]), [rows["city"].tolist(), rows["zip"].tolist()]
    for fit in one:
        assert one[fit].predict(numbers, places) == pytest.approx(many[fit].predict(numbers, places), abs=1e-9)


@pytest.mark.parametrize("settings", [SMALL.forest, SMALL.boosted])
def test_trees_sum_smaller_siblings_and_ignore_the_order_of_rows(monkeypatch, settings):
    draw = np.random.default_rng(3)
    numbers, places = draw.normal(size=(3000, 5)), [draw.choice(["A", "B", "C"], 3000), draw.choice(["1", "2"], 3000)]
    labels = numbers[:, 0] + numbers[:, 1] ** 2 + (places[0] == "B") + draw.normal(size=3000) / 9
    weights, keys = draw.random(3000), np.arange(3000, dtype=np.uint64)
    bins = trees.Bins([np.arange(-15, 16) / 8] * 5, [["A", "B", "C"], ["1", "2"]], np.zeros(5))
    summed, sums = [], trees.Part.sums

    def noted(part, tree, nodes, *more):
        out = sums(part, tree, nodes, *more)
        summed.append((len(tree.left), out[2][:, :trees.BINS].sum()))
        return out

    monkeypatch.setattr(trees.Part, "sums", noted)
    grown = []
    for order in (np.arange(3000), draw.permutation(3000)):
        codes = bins.packed(numbers[order], [p[order].tolist() for p in places])
        part = trees.Part(0, np.ascontiguousarray(codes.T), labels[order], weights[order], keys[order])
        grown.append(trees.grow_trees(trees.Here([part]), {0: bins}, settings, range(settings.trees))[0])
    for name in ("cut", "left", "value"):
        assert np.array_equal(getattr(grown[0][1], name), getattr(grown[1][1], name))
    whole = max(rows for _, rows in summed)
    assert all(rows <= whole / 2 for nodes, rows in summed if nodes > 1)


@pytest.mark.parametrize("settings", [SMALL.forest, SMALL.boosted])
def test_rows_lie_in_the_order_of_their_nodes(monkeypatch, settings):
    draw = np.random.default_rng(5)
    monkeypatch.setattr(trees, "ROWS_ALONE", 200)  # nodes summed alone and together
    numbers, places = draw.normal(size=(2000, 3)), [draw.choice(["A", "B"], 2000), draw.choice(["1", "2"], 2000)]
    bins = trees.Bins([np.arange(-15, 16) / 8] * 3, [["A", "B"], ["1", "2"]], np.zeros(3))
    codes = np.ascontiguousarray(bins.packed(numbers, [p.tolist() for p in places]).T)
    part = trees.Part(0, codes, numbers[:, 0] * numbers[:, 1] + (places[0] == "B"), np.ones(2000), np.arange(2000, dtype=np.uint64))
    rows = trees.Here([part.started(0.0, (2.0 ** -30, 2.0 ** -30))])
    tree = trees._grow(rows, {0: bins}, [0], settings)[0, 0]
    seats = rows.parts[0].seated(tree, 0, bins, settings)
    ends = trees.Ensemble.of([tree]).leaves(bins.of(numbers, [p.tolist() for p in places]), bins.numeric)
    assert sum(stop - start for start, stop in seats.spans.values()) == len(seats.rows)
    assert len(seats.spans) > 4
    for node, (start, stop) in seats.spans.items():
        assert set(ends[seats.rows[start:stop]]) <= {node}


@pytest.mark.parametrize("candidate", ops.CANDIDATES)
def test_shuffled_features_equal_scoring_everything_again(spark, candidate):
    data = ops.training_rows(training_rows(spark, 200))
    model = ops.fit_models(candidate, data, SMALL)[0]
    rows = data.rows.toPandas()
    numbers, cities, zips = np.stack(rows["numbers"]), rows["city"].to_numpy(), rows["zip"].to_numpy()
    order = np.random.default_rng(1).permutation(len(rows))
    own, other = (numbers, [cities.tolist(), zips.tolist()]), (numbers[order], [cities[order].tolist(), zips[order].tolist()])
    before, used = model.predict(*own), list(range(len(ops.BASE_FEATURES)))
    for feature, change in zip(used, model.changes(own, other, used), strict=True):
        mixed = numbers.copy()
        mixed[:, feature] = numbers[order, feature]
        assert before + change == pytest.approx(model.predict(mixed, own[1]), abs=1e-9)


@pytest.mark.parametrize("candidate", ["ridge", "boosted"])
def test_learning_curve_sizes(spark, candidate):
    curve = ops.learning_curve(training_rows(spark, 203), candidate, SMALL, n_folds=3, sizes=4).orderBy(
        "size_fraction").collect()
    assert [r.size_fraction for r in curve] == pytest.approx([0.1, 0.4, 0.7, 1.0])
    assert [r.train_rows for r in curve] == pytest.approx([0.1 * 135.3, 0.4 * 135.3, 0.7 * 135.3, 135.3], abs=1)
    assert curve[-1].val_rmse_mean < curve[0].val_rmse_mean


def test_stages_follow_new_files(spark, tmp_path):
    from valuora.session import stage
    table = str(tmp_path / "listing_exports.parquet")
    count = lambda: stage(spark, str(tmp_path), "count", lambda: spark.read.parquet(table)).count()
    spark.range(3).write.parquet(table)
    assert count() == 3
    spark.range(4).write.mode("append").parquet(table)
    assert count() == 7


def test_equal_predictions_have_no_trend(spark):
    from valuora.operators.diagnostics import residual_trend
    assert residual_trend(spark.createDataFrame([(5.0, 1.0)] * 40, "pred double, residual double")).count() == 0


def test_each_model_grows_in_a_task_of_its_own(spark):
    rows = spark.range(120).select((F.col("id") % 6).cast("int").alias("fit"))
    placed = trees.own_tasks(rows, {fit: 20 + fit for fit in range(6)}, 3)
    found = placed.select("fit", "share", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(found) == len({r.task for r in found}) == 18
    assert {r.fit for r in found if r.task < 3} == {5}  # the largest first


def test_features_of_a_place_are_summed_with_it():
    draw = np.random.default_rng(7)
    place = draw.integers(0, 40, 6000)
    numbers = np.stack([draw.normal(size=6000), *(np.sin(place * k) for k in (1, 2, 3))], axis=1)
    places = [[f"C{p // 2}" for p in place], [f"Z{p}" for p in place]]
    bins = trees.Bins([np.linspace(-1, 1, 31)] * 4, [sorted(set(names)) for names in places], np.zeros(4))
    part = trees.Part(0, np.ascontiguousarray(bins.packed(numbers, places).T), numbers[:, 0], np.ones(6000),
                      np.arange(6000, dtype=np.uint64)).started(0.0, (2.0 ** -30, 2.0 ** -30))
    assert len(part.combinations(bins).codes) == 2  # the free number, and all that the place decides
    settings = ops.TreeSettings(trees=1, max_depth=1, learning_rate=0.1)
    weight, target, rows = part.sums(trees.Tree(), np.zeros(1, np.int64), 0, bins, settings)
    codes = bins.of(numbers, places)
    assert np.array_equal(rows[0], np.bincount(codes.ravel(), minlength=bins.total))
    assert target[0] == pytest.approx(np.bincount(codes.ravel(), np.repeat(numbers[:, 0], codes.shape[1]), bins.total), abs=1e-4)


def test_holdout_is_predicted_once(spark):
    rows = ops.stratified_holdout(training_rows(spark, 200).withColumn("mode", F.lit("sold")))
    cv = spark.createDataFrame([("ridge", 0.1)], "candidate string, rmse_mean double")
    _, hold, calibration = ops.train_bundle(rows, cv, SMALL)
    for table in (hold, calibration):
        assert "ArrowEvalPython" not in table._jdf.queryExecution().optimizedPlan().toString()
