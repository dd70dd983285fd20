"""Jobs on the shared test tables: models, regression and sketch bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarrykit.plans import accounts, catalog, tracks


def test_regression_matches_brute_force(spark, sf001):
    pts = tracks.points(spark, sf001)
    rows = [(r["line_id"], r["label"], r["features"]) for r in pts.collect()]
    lo = min(r[1] for r in rows)
    u = {r["line_id"]: r["split"] for r in tracks.points_split(spark, sf001).collect()}
    x = np.array([r[2] for r in rows])
    x = x / np.where(np.linalg.norm(x, axis=1) > 0, np.linalg.norm(x, axis=1), 1)[:, None]
    y = np.array([r[1] - lo for r in rows])
    train = np.array([u[r[0]] == "train" for r in rows])
    xt, yt, n = x[train], y[train], train.sum()
    w = np.zeros(12)
    hist = []
    for i in range(50):
        hist.append(math.sqrt(np.mean((yt - xt @ w) ** 2)))
        w = w - (xt.T @ (xt @ w - yt)) / (n * math.sqrt(i + 1))
    fit = {r["feature"]: r["weight"] for r in tracks.linear_fit(spark, sf001).collect()}
    assert [fit[j] for j in range(1, 13)] == pytest.approx(list(w), rel=1e-8)
    curve = [r["rmse"] for r in tracks.training_curve(spark, sf001).orderBy("iteration").collect()]
    assert curve == pytest.approx(hist, rel=1e-8)
    report = {r["split"]: r for r in tracks.year_regression_report(spark, sf001).collect()}
    test = np.array([u[r[0]] == "test" for r in rows])
    assert report["test"]["n_rows"] == test.sum()
    assert report["test"]["rmse"] == pytest.approx(math.sqrt(np.mean((y[test] - x[test] @ w) ** 2)), rel=1e-8)
    resid = tracks.regression_residuals(spark, sf001).agg(F.sqrt(F.avg("squared_error"))).first()[0]
    assert resid == pytest.approx(report["test"]["rmse"], rel=1e-9)


def test_trees_beat_the_floor(spark, sf001):
    floor = accounts.majority_class_error(spark, sf001).first()["test_error"]
    sizes = {r["model"]: r for r in accounts.tree_model_sizes(spark, sf001).collect()}
    assert sizes["random_forest"]["n_trees"] == 20 and sizes["boosted_trees"]["n_trees"] == 10
    for name, row in sizes.items():
        assert row["max_depth"] <= 5
        assert row["total_nodes"] <= 63 * row["n_trees"]
        assert row["test_error"] <= floor + 0.02, name


def test_classifier_predictions_use_known_labels(spark, sf001):
    labels = {r["label"] for r in accounts.label_index(spark, sf001).collect()}
    preds = accounts.random_forest(spark, sf001)
    assert {r["prediction"] for r in preds.select("prediction").distinct().collect()} <= labels
    n_test = accounts.account_split(spark, sf001).where(F.col("split") == "test").count()
    assert preds.count() == n_test


def test_naive_bayes_thetas_sum_to_one(spark, sf001):
    params = accounts.naive_bayes_params(spark, sf001)
    for r in params.groupBy("label").agg(F.sum("theta").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)


def test_merge_equals_full_build(spark, odd_dir):
    merged = accounts.account_feature_merge(spark, odd_dir)
    full = accounts.account_feature_table(spark, odd_dir)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_no_python_evaluation_in_plans(spark, sf001):
    for df in [tracks.year_baseline_report(spark, sf001), catalog.catalog_tfidf(spark, sf001),
               accounts.account_feature_table(spark, sf001), catalog.tfidf_top_terms(spark, sf001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_regression_by_width_full_width_matches_report(spark, sf001):
    by_width = {(r["width"], r["split"]): r["rmse"] for r in tracks.regression_by_width(spark, sf001).collect()}
    report = {r["split"]: r["rmse"] for r in tracks.year_regression_report(spark, sf001).collect()}
    for split, rmse in report.items():
        assert by_width[(12, split)] == pytest.approx(rmse, rel=1e-12)
    assert {w for w, _ in by_width} == {2, 5, 12}


def test_regression_by_width_matches_brute_force_on_two_features(spark, sf001):
    rows = [(r["line_id"], r["label"], r["features"]) for r in tracks.points(spark, sf001).collect()]
    lo = min(r[1] for r in rows)
    split = {r["line_id"]: r["split"] for r in tracks.points_split(spark, sf001).collect()}
    x = np.array([r[2] for r in rows])
    norms = np.linalg.norm(x, axis=1)
    x = (x / np.where(norms > 0, norms, 1)[:, None])[:, :2]
    y = np.array([r[1] - lo for r in rows])
    train = np.array([split[r[0]] == "train" for r in rows])
    w = np.zeros(2)
    for i in range(50):
        w = w - (x[train].T @ (x[train] @ w - y[train])) / (train.sum() * math.sqrt(i + 1))
    test = np.array([split[r[0]] == "test" for r in rows])
    want = math.sqrt(np.mean((y[test] - x[test] @ w) ** 2))
    got = [r["rmse"] for r in tracks.regression_by_width(spark, sf001).collect()
           if r["width"] == 2 and r["split"] == "test"][0]
    assert got == pytest.approx(want, rel=1e-8)


def test_confusion_counts_cover_the_test_split(spark, sf001):
    conf = accounts.classifier_confusion(spark, sf001)
    n_test = accounts.account_split(spark, sf001).where(F.col("split") == "test").count()
    per_model = {r["model"]: r["n"] for r in conf.groupBy("model").agg(F.sum("n_accounts").alias("n")).collect()}
    assert per_model == {m: n_test for m in ["random_forest", "decision_tree", "boosted_trees", "naive_bayes"]}
