"""Operators on small inputs with known answers."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from quarrykit.functions.hashing import unit_hash
from quarrykit.functions.text import tokenize
from quarrykit.operators import accounts, prepare, regression, text


def points(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, label double, features array<double>")


def test_gradient_terms_match_hand_values(spark):
    df = points(spark, [(1, 3.0, [6.0, 2.0, 1.0])])
    got = [r["gradient"] for r in regression.gradient_terms(df, [4.0, 5.0, 6.0]).orderBy("feature").collect()]
    assert got == pytest.approx([222.0, 74.0, 37.0])
    df2 = points(spark, [(1, 5.0, [3.4, 4.1, 2.5])])
    got2 = [r["gradient"] for r in regression.gradient_terms(df2, [1.5, 2.2, 3.4]).orderBy("feature").collect()]
    assert got2 == pytest.approx([59.908, 72.242, 44.05])


def test_predict(spark):
    df = points(spark, [(1, 3.0, [6.0, 2.0, 1.0]), (2, 5.0, [3.4, 4.1, 2.5])])
    got = {r["line_id"]: r["prediction"] for r in regression.predict(df, [4.0, 5.0, 6.0]).collect()}
    assert got == pytest.approx({1: 40.0, 2: 49.1})


@pytest.mark.parametrize("method", ["gram", "passes"])
def test_descent_first_steps(spark, method):
    df = points(spark, [(1, 1.0, [1.0, 0.0]), (2, 3.0, [0.0, 1.0])])
    one = regression.fit_linear(df, 2, iterations=1, method=method)
    assert one.weights == pytest.approx([0.5, 1.5])
    two = regression.fit_linear(df, 2, iterations=2, method=method)
    assert two.weights == pytest.approx([0.676777, 2.030330], abs=1e-6)
    assert two.history == pytest.approx([2.236068, 1.118034], abs=1e-6)


def test_descent_methods_agree_and_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 5))
    y = rng.normal(size=40) * 3 + 2
    df = points(spark, [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(40)])
    gram = regression.fit_linear(df, 5, iterations=5, method="gram")
    passes = regression.fit_linear(df, 5, iterations=5, method="passes")
    w = np.zeros(5)
    hist = []
    for i in range(5):
        hist.append(math.sqrt(np.mean((y - x @ w) ** 2)))
        w = w - (x.T @ (x @ w - y)) / (40 * math.sqrt(i + 1))
    assert gram.weights == pytest.approx(list(w), rel=1e-9)
    assert passes.weights == pytest.approx(list(w), rel=1e-9)
    assert gram.history == pytest.approx(hist, rel=1e-9)


def test_ragged_input_is_rejected(spark):
    df = points(spark, [(1, 1.0, [1.0, 0.0]), (2, 3.0, [0.0])])
    with pytest.raises(ValueError):
        regression.fit_linear(df, 2, iterations=1)


def test_normalize_matches_mllib(spark):
    df = points(spark, [(1, 1.0, [3.0, 4.0]), (2, 2.0, [0.0, 0.0]), (3, 0.0, [-1.0, 2.5])])
    ours = {r["line_id"]: r["features"] for r in prepare.normalize_rows(df, 2).collect()}
    assert ours[1] == pytest.approx([0.6, 0.8])
    assert ours[2] == [0.0, 0.0]
    ml = Normalizer(p=2.0, inputCol="v", outputCol="n").transform(df.withColumn("v", array_to_vector("features")))
    theirs = {r["line_id"]: r["a"] for r in ml.select("line_id", vector_to_array("n").alias("a")).collect()}
    for k in ours:
        assert ours[k] == pytest.approx(theirs[k])


def test_label_min_is_numeric(spark):
    df = points(spark, [(1, 999.0, [1.0]), (2, 1922.0, [1.0])])
    assert prepare.label_min(df).first()["min_label"] == 999.0
    shifted = {r["line_id"]: r["label"] for r in prepare.label_shift(df).collect()}
    assert shifted == {1: 0.0, 2: 923.0}


def test_split_is_repeatable_and_partition_free(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["split"] for r in prepare.assign_split(df, "line_id").collect()}
    b = {r["line_id"]: r["split"] for r in prepare.assign_split(df.repartition(7), "line_id").collect()}
    assert a == b
    counts = {s: list(a.values()).count(s) for s in ("train", "validation", "test")}
    assert sum(counts.values()) == 2000
    assert 0.65 < counts["train"] / 2000 < 0.75
    one = spark.createDataFrame([(1,)], "line_id bigint").select(unit_hash(F.col("line_id"), 52).alias("u")).first()["u"]
    assert one == pytest.approx(int("c562670e", 16) / 4294967296)


def test_split_counts_include_empty_splits(spark):
    df = spark.createDataFrame([(1, "train"), (2, "train")], "line_id bigint, split string")
    got = {r["split"]: (r["n_rows"], r["share"]) for r in prepare.split_counts(df, ["train", "validation", "test"]).collect()}
    assert got == {"train": (2, 1.0), "validation": (0, 0.0), "test": (0, 0.0), "all": (2, 1.0)}


def test_tokenizers(spark):
    df = spark.createDataFrame([("Café_X v2.0 Über",), (None,)], "t string")
    rows = df.select(tokenize(F.col("t")).alias("a"), tokenize(F.col("t"), unicode=True).alias("u")).collect()
    assert rows[0]["a"] == ["caf", "_x", "v2", "0", "ber"]
    assert rows[0]["u"] == ["café_x", "v2", "0", "über"]
    assert rows[1]["a"] == [] and rows[1]["u"] == []


def test_tfidf_small_corpus(spark):
    recs = spark.createDataFrame([(1, "a", "The red pen, red!"), (2, "b", "blue pen"), (3, "c", "the"), (4, "a", "ink")],
                                 "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("the",), ("The",), ("and ",), ("",)], "word string")
    tf = text.term_frequency(text.with_tokens(recs), stop)
    weights = text.idf(text.document_frequency(tf), text.document_count(recs))
    got = {(r["doc_id"], r["token"]): (r["tf"], r["idf"], r["tfidf"]) for r in text.tfidf(tf, weights).collect()}
    assert got == {("a", "ink"): (1, 3.0, 3.0), ("a", "pen"): (1, 1.5, 1.5), ("a", "red"): (2, 3.0, 6.0),
                   ("b", "blue"): (1, 3.0, 3.0), ("b", "pen"): (1, 1.5, 1.5)}


def test_stop_words_are_removed_in_place(spark):
    recs = spark.createDataFrame([(1, "a", "the red the pen red"), (2, "a", "the"), (3, "b", None), (4, "b", "ink")],
                                 "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("the",), ("pen",), ("the",), (None,)], "word string")
    out = text.remove_stop_words(text.with_tokens(recs), stop, ["line_id"], count_removed=True)
    assert {r["line_id"]: (r["doc_id"], r["tokens"], r["n_removed"]) for r in out.collect()} == {
        1: ("a", ["red", "red"], 3), 2: ("a", [], 1), 3: ("b", [], 0), 4: ("b", ["ink"], 0)}


def test_likeness_of_products_in_two_feeds(spark):
    recs = spark.createDataFrame(
        [("shop", "x", "A a b"), ("market", "x", "b"), ("shop", "y", "a"), ("market", "z", "c"), ("market", "z", "c"),
         ("shop", "v", "c"), ("market", "v", "d the"), ("shop", "w", "the"), ("market", "w", "d"), ("shop", "u", "e"),
         ("market", "X", "b")], "source string, doc_id string, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = dict(tuple(r) for r in text.feed_likeness(text.with_tokens(recs), stop, "shop", "market").collect())
    # a and b are each in two products, so they weigh the same: (2, 1) against (0, 1).
    assert got == {"x": pytest.approx(1 / 5 ** 0.5), "v": 0.0, "w": None}


def test_histogram_bins(spark):
    idf = spark.createDataFrame([(1.5,), (3.0,), (3.0,), (3.0,)], "idf double")
    got = {r["bin"]: r["n_tokens"] for r in text.idf_histogram(idf).collect()}
    assert len(got) == 50 and got[0] == 1 and got[49] == 3 and sum(got.values()) == 4
    flat = spark.createDataFrame([(2.0,), (2.0,)], "idf double")
    rows = {r["bin"]: r for r in text.idf_histogram(flat).collect()}
    assert rows[25]["n_tokens"] == 2 and rows[0]["lower"] == pytest.approx(1.5)


def test_merge_order_and_empty_documents(spark):
    rows = spark.createDataFrame(
        [("shop", "f2", 1, "x", ["s1"]), ("market", "f9", 3, "x", ["m1", "m2"]),
         ("market", "f1", 2, "x", ["m0"]), ("shop", "f1", 1, "y", [])],
        "source string, file_name string, line_no int, doc_id string, tokens array<string>")
    got = {r["doc_id"]: (r["n_records"], r["tokens"]) for r in text.merge_corpus(rows, ["source", "file_name", "line_no"]).collect()}
    assert got == {"x": (3, ["m0", "m1", "m2", "s1"]), "y": (1, [])}


def test_payment_features(spark):
    cols = ["line_id", "account_id", "export_date"] + [f"attr_{i}" for i in range(1, 5)] \
        + [f"delay_{i}" for i in range(1, 7)] + [f"bill_{i}" for i in range(1, 7)] + [f"paid_{i}" for i in range(1, 7)] + ["label"]
    vals = [1, 7, None, 1.0, 2.0, 3.0, 4.0, 2.0, -1.0, 0.0, -2.0, 1.0, 0.0,
            100.0, -400.0, 0.0, -300.0, 50.0, -50.0, 10.0, 20.0, 30.0, 0.0, 0.0, 0.0, 1.0]
    schema = "line_id bigint, account_id bigint, export_date date, " + ", ".join(f"{c} double" for c in cols[3:])
    row = accounts.payment_features(spark.createDataFrame([vals], schema)).first()
    assert (row["delay"], row["bill"], row["paid"]) == pytest.approx((1.0, 100.0, 10.0))


def test_latest_export_wins(spark):
    import datetime as dt
    schema = "account_id bigint, export_date date, line_id bigint, attr_1 double, attr_2 double, attr_3 double, attr_4 double, delay double, bill double, paid double, label double"
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    current = spark.createDataFrame([(1, d2, 10, 0., 0., 0., 0., 0., 0., 0., 0.), (2, d1, 5, 0., 0., 0., 0., 0., 0., 0., 0.)], schema)
    incoming = spark.createDataFrame([(1, d1, 99, 1., 1., 1., 1., 1., 1., 1., 1.), (2, d1, 6, 2., 2., 2., 2., 2., 2., 2., 1.),
                                      (3, d1, 1, 3., 3., 3., 3., 3., 3., 3., 0.)], schema)
    got = {r["account_id"]: r["line_id"] for r in accounts.upsert_latest(current, incoming).collect()}
    assert got == {1: 10, 2: 6, 3: 1}


def test_term_counts_of_documents_with_several_records(spark):
    recs = spark.createDataFrame([(1, "a", "the red the pen red"), (2, "a", "red the"), (3, "b", "the the"), (4, "c", "")],
                                 "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("the",), ("pen",)], "word string")
    assert [tuple(r) for r in text.term_frequency(text.with_tokens(recs), stop).collect()] == [("a", "red", 3)]
