"""Command-line workflows write their tables and agree with the query jobs."""

import os
import tempfile

from quarrykit.__main__ import main
from quarrykit.plans import accounts, catalog, tracks, workflows
from tests.compare import assert_same_rows


def out_dir():
    return os.path.join(tempfile.mkdtemp(prefix="wf-"), "out")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_usage_on_wrong_arguments(capsys):
    assert main([]) == 2
    assert main(["year-baseline", "only-one"]) == 2
    assert main(["no-such-job", "a", "b"]) == 2
    assert "Jobs:" in capsys.readouterr().err


def test_year_baseline(spark, sf001):
    out = out_dir()
    report = workflows.year_baseline(spark, f"{sf001}/track_lines.parquet", out)
    assert_same_rows(rows(report), rows(tracks.year_baseline_report(spark, sf001)))
    assert_same_rows(rows(spark.read.parquet(f"{out}/test_residuals")),
                     rows(tracks.baseline_residuals(spark, sf001)))
    assert spark.read.parquet(f"{out}/quarantine").count() == tracks.quarantine(spark, sf001).count()


def test_year_regression(spark, sf001):
    out = out_dir()
    report = workflows.year_regression(spark, f"{sf001}/track_lines.parquet", out)
    assert_same_rows(rows(report), rows(tracks.year_regression_report(spark, sf001)))
    assert spark.read.parquet(f"{out}/training_curve").count() == 50


def test_catalog_tfidf_two_feeds(spark, sf001):
    out = out_dir()
    path = f"{sf001}/catalog_lines.parquet"
    got = workflows.catalog_tfidf(spark, [path, path], f"{sf001}/stop_words.parquet", out)
    assert_same_rows(rows(got), rows(catalog.catalog_tfidf(spark, sf001)))
    assert_same_rows(rows(spark.read.parquet(f"{out}/idf_histogram")),
                     rows(catalog.idf_histogram(spark, sf001)))


def test_classifiers(spark, sf001):
    out = out_dir()
    got = {r["model"]: r for r in workflows.classifier_comparison(
        spark, f"{sf001}/account_lines.parquet", out).collect()}
    assert set(got) == {"random_forest", "decision_tree", "boosted_trees", "naive_bayes"}
    assert spark.read.parquet(f"{out}/model_sizes").count() == 3
    assert_same_rows(rows(spark.read.parquet(f"{out}/features")),
                     rows(accounts.account_feature_table(spark, sf001)))


def test_plain_text_inputs(spark, tmp_path):
    tracks_file = tmp_path / "tracks.csv"
    good = [f"{1990 + i % 20},{i % 7}.5,{i % 3},{-i % 11},4,5,6,7,8,9,10,11,{i}" for i in range(60)]
    tracks_file.write_text("\n".join(good + ["year,t01", "", "2001,1,2"]) + "\n")
    out = out_dir()
    report = {r["split"]: r for r in workflows.year_baseline(spark, str(tracks_file), out, text=True).collect()}
    assert sum(r["n_rows"] for r in report.values()) == 60
    assert spark.read.parquet(f"{out}/quarantine").count() == 3

    feed_a = tmp_path / "a.csv"
    feed_b = tmp_path / "b.csv"
    stop = tmp_path / "stop.txt"
    feed_a.write_text('"id","title","description","manufacturer","price"\n"a1","Red Pen","the red ink","Acme","1.5"\n')
    feed_b.write_text('"b1","Blue Pen","","Acme",""\n"a1","Ink","","",""\n')
    stop.write_text("the\nThe\n")
    got = {(r["doc_id"], r["token"]): r["tfidf"] for r in workflows.catalog_tfidf(
        spark, [str(feed_a), str(feed_b)], str(stop), out_dir(), plain=True).collect()}
    assert got[("a1", "red")] == 4.0 and got[("a1", "pen")] == 1.0 and got[("b1", "blue")] == 2.0


def test_wider_points(spark):
    from quarrykit.sources.tracks import judge_track_lines, track_points
    rows = spark.createDataFrame([(1, "f", 1, "2000,1,2,3", None), (2, "f", 2, "2000,1,2", None)],
                                 "line_id bigint, file_name string, line_no int, line string, landed_at timestamp")
    pts = track_points(judge_track_lines(rows, n_features=3)).collect()
    assert [(p["line_id"], p["features"]) for p in pts] == [(1, [1.0, 2.0, 3.0])]


def test_account_features_keyed(spark, sf001):
    out = out_dir()
    got = workflows.account_features(spark, f"{sf001}/account_lines.parquet", out)
    assert_same_rows(rows(got), rows(accounts.account_feature_table(spark, sf001)))
    from pyspark.sql import functions as F
    files = spark.read.parquet(f"{out}/features").groupBy(F.input_file_name().alias("f")).agg(
        F.min("account_id").alias("lo"), F.max("account_id").alias("hi"))
    ranges = sorted((r["lo"], r["hi"]) for r in files.collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
