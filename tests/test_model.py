"""Split quotas, exact split, logistic fit against Newton, metrics and AUC against brute force."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulon.operators import logistic
from tabulon.operators import model as M
from tabulon.operators.ranking import class_quotas, dense_ids, exact_roc_auc


def test_quotas_reproduce_published_split():
    q = class_quotas({0: 24698, 1: 7839}, 0.2)
    assert sum(q.values()) == 26029 and 24698 - q[0] == 4940 and 7839 - q[1] == 1568


def test_quota_tie_goes_to_larger_class():
    q = class_quotas({0: 5, 1: 5}, 0.5)
    assert sum(q.values()) == 5 and q[0] == 3 or q[1] == 3


def test_stratified_split_exact_and_deterministic(spark):
    rows = [(f"f{i % 3}", i, int(i % 4 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label int")
    out, sizes = M.stratified_split(df, "label", ["file_name", "line_no"], 0.2, 42)
    got = out.groupBy("label", "split").count().collect()
    counts = {(r.label, r.split): r["count"] for r in got}
    assert counts[(0, "train")] == sizes["train_quotas"][0] and counts[(1, "train")] == sizes["train_quotas"][1]
    assert out.count() == 2000 and out.select("file_name", "line_no").distinct().count() == 2000
    again, _ = M.stratified_split(df.repartition(7), "label", ["file_name", "line_no"], 0.2, 42)
    a = {(r.file_name, r.line_no, r.split) for r in out.collect()}
    b = {(r.file_name, r.line_no, r.split) for r in again.collect()}
    assert a == b


def test_split_marks_rows_without_moving_them(spark):
    df = spark.range(3000).selectExpr("id as line_no", "if(id % 7 = 0, null, 'f') as file_name", "int(id % 3 = 0) as label")
    out, sizes = M.stratified_split(df, "label", ["file_name", "line_no"], 0.2, 42)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    train = {r.label: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert train == sizes["train_quotas"] and out.count() == 3000


def test_split_is_exact_where_equal_rows_lie_on_the_boundary(spark):
    df = spark.createDataFrame([("f", 1, i % 2) for i in range(50)], "file_name string, line_no bigint, label int")
    out, sizes = M.stratified_split(df, "label", ["file_name", "line_no"], 0.2, 42)
    train = {r.label: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert train == sizes["train_quotas"] and out.count() == 50


def test_dense_ids_over_thousands_of_buckets(spark):
    df = spark.range(0, 60_000, 3).selectExpr("id - 30000 as load_seq")
    out = dense_ids(df, "load_seq", rows_per_bucket=10).orderBy("load_seq").collect()
    assert [row.id for row in out] == list(range(1, 20_001))


def test_dense_ids_are_gap_free_in_key_order(spark):
    df = spark.createDataFrame([(k * 7 + 3,) for k in range(5000)], "load_seq bigint")
    out = dense_ids(df, "load_seq", rows_per_bucket=300).orderBy("load_seq").collect()
    assert [r.id for r in out] == list(range(1, 5001))


def test_exact_auc_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300), 2)          # rounding makes ties
    df = spark.createDataFrame([(int(l), float(s)) for l, s in zip(labels, scores)], "y int, p double")
    got = exact_roc_auc(df, "y", "p").first().roc_auc
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert got == pytest.approx(want)
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, p double")
    assert exact_roc_auc(one_class, "y", "p").first().roc_auc is None


def test_metrics_from_published_confusion(spark):
    cells = [(0, 0, 3940), (0, 1, 1000), (1, 0, 220), (1, 1, 1348)]
    rows = [(a, p) for a, p, n in cells for _ in range(n)]
    preds = spark.createDataFrame(rows, "income_label int, prediction int")
    m = M.binary_metrics(preds).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.812538, 0.574106, 0.859694, 0.688458), abs=1e-6)
    conf = M.confusion_counts(preds)
    assert sorted(map(tuple, conf.collect())) == cells
    rep = {r.label: r for r in M.classification_report(conf).collect()}
    assert (rep["macro avg"].precision, rep["macro avg"].recall, rep["macro avg"].f1) == pytest.approx(
        (0.7606, 0.8286, 0.7772), abs=1e-4)
    assert (rep["weighted avg"].precision, rep["weighted avg"].recall, rep["weighted avg"].f1) == pytest.approx(
        (0.8572, 0.8125, 0.8232), abs=1e-4)
    assert rep["0"].support == 4940 and rep["1"].support == 1568


def newton_fit(x, y, w, c=1.0):
    """Minimise |b|^2/2 + C sum w logloss with an unpenalised intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + reg @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_newton_and_survives_reload(spark, scratch):
    rng = np.random.default_rng(11)
    n = 400
    num = rng.normal(size=(n, 2))
    cat = rng.choice(["x", "y", "z"], n)
    logit = 1.5 * num[:, 0] - num[:, 1] + (cat == "y") * 1.0 - 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"r{i}", float(num[i, 0]), float(num[i, 1]), str(cat[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, a double, b double, k string, label int")
    spec = M.FeatureSpec(numeric=[("a", "a"), ("b", "b")], categorical=[("k", "k")])
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    model, fitted = M.fit_pipeline(df, spec, "label", counts)
    weights = M.balanced_weights(counts)
    feats = np.array([r.features for r in M.feature_matrix(model, df, ["id"]).orderBy("id").collect()])
    ordered = df.orderBy("id").collect()
    yy = np.array([r.label for r in ordered])
    ww = np.array([weights[v] for v in yy])
    beta = newton_fit(feats, yy, ww)
    coefs = {r.feature_name: r.coefficient for r in M.coefficients(model, fitted.feature_names, spark).collect()}
    got = np.array([coefs[n] for n in fitted.feature_names] + [coefs["intercept"]])
    assert np.allclose(got, beta, atol=1e-4)
    assert fitted.feature_names == ["numeric__a", "numeric__b", "categorical__k_x", "categorical__k_y",
                                    "categorical__k_z"]
    # An unseen category encodes as all zeros; a null takes the training mode.
    unseen = spark.createDataFrame([("u", 0.0, 0.0, "w", 0), ("v", 0.0, 0.0, None, 0)], df.schema)
    enc = {r.id: r.features[2:] for r in M.feature_matrix(model, unseen, ["id"]).collect()}
    assert enc["u"] == [0.0, 0.0, 0.0] and sum(enc["v"]) == 1.0
    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(path)
    a = M.score(model, df, ["id"]).orderBy("id").collect()
    b = M.score(again, df, ["id"]).orderBy("id").collect()
    assert a == b
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in a)


def test_fitted_statistics(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "v double, c string")
    spec = M.FeatureSpec(numeric=[("v", "v")], categorical=[("c", "c")])
    assert M.fit_medians(df, spec) == {"v": 2.5}
    assert M.fit_modes(df, spec) == {"c": "a"}          # tie goes to the smaller value
    means, scales = M.fit_scales(df, spec, {"v": 2.5})
    vals = np.array([1.0, 2.0, 3.0, 10.0, 2.5])
    assert means["v"] == pytest.approx(vals.mean()) and scales["v"] == pytest.approx(vals.std())
    const = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert M.fit_scales(const, M.FeatureSpec([("v", "v")], []), {"v": 4.0})[1] == {"v": 1.0}
    assert M.fit_slots(df.withColumn("c", F.col("c")), spec, {"c": "a"}) == {"c": ["a", "b"]}


def test_model_jobs_share_one_fit_and_agree(spark, data_dir):
    import os
    from tabulon.plans import census_model as CM
    base = os.path.join(data_dir, "sf0.001")
    run = CM.model_run(spark, base)
    assert CM.model_run(spark, base) is run
    scores = CM.census_predict_scores(spark, base).collect()
    cells = {(r.actual, r.predicted): r.rows for r in CM.census_confusion_matrix(spark, base).collect()}
    want = {(a, p): 0 for a in (0, 1) for p in (0, 1)}
    for r in scores:
        want[(r.income_label, r.prediction)] += 1
    assert cells == want and len(scores) == run.sizes["test_rows"]
    m = CM.census_binary_metrics(spark, base).first()
    assert m.accuracy == pytest.approx((want[(0, 0)] + want[(1, 1)]) / len(scores))


def test_reload_check_agrees_with_and_without_given_predictions(spark, data_dir, scratch):
    import os
    from tabulon.plans import census_model as CM
    run = CM.model_run(spark, os.path.join(data_dir, "sf0.001"))
    own = CM.roundtrip(run, os.path.join(scratch, "own")).first()
    given = CM.roundtrip(run, os.path.join(scratch, "given"), run.predictions()).first()
    assert own.reload_verified and given.reload_verified
    assert own.test_rows == given.test_rows == run.sizes["test_rows"] and own.mismatches == 0


def test_a_fit_that_begins_near_the_minimum_ends_there_in_fewer_passes(spark):
    rows = spark.range(400).select(
        F.array(F.sin("id"), F.cos(F.col("id") * 3)).alias("numbers"), F.array((F.col("id") % 4).cast("int")).alias("slots"),
        (F.sin("id") + F.cos(F.col("id") * 7) > 0.2).cast("double").alias("label"), F.lit(1.5).alias("weight"))
    weights, intercept, passes = logistic.fit(rows, 2, [3])
    again, same_intercept, fewer = logistic.fit(rows, 2, [3], start=np.append(weights + 0.01, intercept))
    assert fewer < passes
    np.testing.assert_allclose([*again, same_intercept], [*weights, intercept], atol=1e-6)


def test_packed_rows_give_the_derivatives_of_the_one_hot_matrix():
    rng = np.random.default_rng(5)
    numbers, slots, label, weight = rng.normal(size=(90, 2)), rng.integers(0, 4, (90, 2)), rng.integers(0, 2, 90), rng.random(90)
    rows = pa.record_batch([pa.array(numbers.tolist()), pa.array(slots.tolist(), pa.list_(pa.int32())), pa.array(label.astype(float)),
                            pa.array(weight)], names=["numbers", "slots", "label", "weight"])
    blocks = list(logistic.packed([rows.slice(0, 50), rows.slice(50)]))
    assert [block.num_rows for block in blocks] == [1, 1]
    # Slot 3 lies beyond the three slots of the second category.
    x = np.hstack([numbers, np.eye(4)[slots[:, 0]], np.eye(4)[slots[:, 1]][:, :3], np.ones((90, 1))])
    beta = rng.normal(size=10)
    got = sum(map(logistic.derivatives(beta, [4, 3]), blocks))
    chance = 1 / (1 + np.exp(-x @ beta))
    loss = -weight @ np.where(label == 1, np.log(chance), np.log(1 - chance))
    curve = x.T @ (x * (weight * chance * (1 - chance))[:, None])
    np.testing.assert_allclose(got, [loss, *(x.T @ (weight * (chance - label))), *curve.ravel()], atol=1e-9)


def test_rows_of_several_training_sets_are_counted_once_for_all(spark):
    spec = M.FeatureSpec([("n", "n")], [("c", "c")])
    rows = spark.createDataFrame([(i % 3 + 1, (i * i) % 17, "abc"[i % 2 + i % 5 // 4]) for i in range(40)], "fold int, n int, c string")
    others = F.filter(F.sequence(F.lit(1), F.lit(3)), lambda k: k != F.col("fold"))
    shared = M.fit_features_by(rows, spec, "fold", others)
    for fold in (1, 2, 3):
        own = M.fit_features(rows.where(F.col("fold") != fold), spec)
        assert (shared[fold].medians, shared[fold].modes, shared[fold].slots) == (own.medians, own.modes, own.slots)
        assert shared[fold].means == pytest.approx(own.means) and shared[fold].scales == pytest.approx(own.scales)
